SELECT slate_id, position, count(*) AS n_players, avg(avg_points) AS replacement_level,
    row_number() OVER (PARTITION BY slate_id ORDER BY count(*) DESC, position)::INT AS count_rank
FROM clean_players
WHERE position IS NOT NULL
GROUP BY slate_id, position
