SELECT DISTINCT slate_id, normalized_name
FROM listed_players LEFT JOIN match_keys USING (name)
WHERE available
