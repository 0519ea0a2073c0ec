WITH elements AS (
    SELECT listing_id, unnest(listed) AS element, (generate_subscripts(listed, 1) - 1)::INT AS ordinal
    FROM (
        SELECT listing_id, CASE WHEN json_valid(payload) THEN json_extract(payload, '$.draftGroups[*]') END AS listed
        FROM contest_listings
    )
)
SELECT listing_id, ordinal,
    try_cast(regexp_extract((element -> 'draftGroupId')::VARCHAR, '^-?\d+$') AS BIGINT) AS slate_id,
    try_cast(regexp_extract((element -> 'gameCount')::VARCHAR, '^-?\d+$') AS BIGINT) AS game_count
FROM elements
