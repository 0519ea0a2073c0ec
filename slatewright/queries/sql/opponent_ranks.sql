SELECT result.season, league_id, position, opponent, count(*) AS n_results, avg(points) AS mean_allowed,
    dense_rank() OVER (PARTITION BY result.season, league_id, position ORDER BY round(avg(points), 9))::INT
        AS defense_rank
FROM upsert_weekly_results AS result JOIN games USING (game_id)
WHERE points IS NOT NULL AND position IS NOT NULL AND opponent IS NOT NULL
GROUP BY result.season, league_id, position, opponent
