SELECT slate_id, row_ord, position, avg_points,
    CASE WHEN position IS NOT NULL THEN avg(avg_points) OVER (PARTITION BY slate_id, position) END AS replacement_level,
    avg_points - replacement_level AS vorp
FROM clean_players
