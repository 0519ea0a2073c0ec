WITH earlier AS (
    SELECT *, [
        lag(points, 1 IGNORE NULLS) OVER career,
        lag(points, 2 IGNORE NULLS) OVER career,
        lag(points, 3 IGNORE NULLS) OVER career
    ] AS scores
    FROM upsert_weekly_results
    WINDOW career AS (PARTITION BY player_id ORDER BY season, week, game_id)
)
SELECT player_id, game_id, season, week, list_count(scores)::INT AS n_games, list_avg(scores) AS form_points,
    scores[1] - scores[2] AS form_change
FROM earlier
