WITH tokens AS (
    SELECT request_id, unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (SELECT DISTINCT request_id, string_split(exclude_players, ',') AS names FROM lineup_requests)
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY place) - 1)::INT AS ordinal,
    name AS typed_name, normalized_name
FROM tokens JOIN match_keys USING (name)
WHERE regexp_matches(name, '[^\pZ\x09-\x0d\x1c-\x1f\x85]')
