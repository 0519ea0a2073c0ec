SELECT player_id, game_id, season, week, team, opponent, position, salary,
    CASE WHEN isfinite(points) THEN points END AS points,
    count(DISTINCT loaded_at) OVER (PARTITION BY player_id, game_id) AS n_versions
FROM weekly_results
QUALIFY row_number() OVER (PARTITION BY player_id, game_id ORDER BY loaded_at DESC) = 1
