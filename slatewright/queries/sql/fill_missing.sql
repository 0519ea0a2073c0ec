SELECT player_id, game_id, season, coalesce(result.position, 'UNKNOWN') AS position,
    coalesce(salary, avg(salary) OVER (PARTITION BY season, coalesce(result.position, 'UNKNOWN')), 0) AS salary,
    points, result.position IS NULL AS position_filled, result.salary IS NULL AS salary_filled
FROM upsert_weekly_results AS result
WHERE points IS NOT NULL
