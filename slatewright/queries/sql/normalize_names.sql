SELECT slate_id, row_ord, name, normalized_name,
    count(normalized_name) OVER (PARTITION BY slate_id, normalized_name) AS n_namesakes
FROM slate_players LEFT JOIN match_keys USING (name)
