-- The match key of every name in the tables. DuckDB has no compatibility decomposition,
-- so only accents, Latin ligatures, full-width letters and wide spaces are covered.
WITH names AS (
    SELECT name FROM slate_players
    UNION SELECT player_name FROM rosters
    UNION SELECT unnest(string_split(exclude_players, ',')) FROM lineup_requests
), plain AS (
    SELECT name, array_to_string([
        CASE
            WHEN unicode(letter) BETWEEN 65281 AND 65374 THEN chr(unicode(letter) - 65248)
            WHEN unicode(letter) BETWEEN 64256 AND 64262
                THEN ['ff', 'fi', 'fl', 'ffi', 'ffl', 'st', 'st'][unicode(letter) - 64255]
            ELSE regexp_replace(letter, '[\x09-\x0d\x1c-\x1f\xa0\x{2000}-\x{200a}\x{202f}\x{205f}\x{3000}]', ' ')
        END
        FOR letter IN string_split(strip_accents(name), '')
    ], '') AS letters
    FROM names
    WHERE name IS NOT NULL
)
SELECT name,
    lower(trim(regexp_replace(regexp_replace(letters, '[^A-Za-z ]', '', 'g'), ' +', ' ', 'g'))) AS normalized_name
FROM plain
