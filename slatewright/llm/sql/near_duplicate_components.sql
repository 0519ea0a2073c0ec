WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id
), pairs AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS shared
    FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY ALL
), links AS (
    SELECT pairs.doc_id, partner
    FROM pairs JOIN sizes one ON one.doc_id = pairs.doc_id JOIN sizes other ON other.doc_id = partner
    WHERE 100 * shared >= 85 * (one.size + other.size - shared)
), reached (doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT links.doc_id, target FROM links JOIN reached ON reached.doc_id = partner
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM (SELECT doc_id, min(target) AS component_id FROM reached GROUP BY doc_id)
LEFT JOIN sizes USING (doc_id)
LEFT JOIN (SELECT doc_id, count(*) AS n_links FROM links GROUP BY doc_id) USING (doc_id)
