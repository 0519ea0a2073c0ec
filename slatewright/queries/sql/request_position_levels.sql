SELECT request_id, position, count(*) AS n_players, avg(avg_points) AS replacement_level,
    row_number() OVER (PARTITION BY request_id ORDER BY count(*) DESC, position)::INT AS count_rank
FROM exclude_players
WHERE position IS NOT NULL
GROUP BY request_id, position
