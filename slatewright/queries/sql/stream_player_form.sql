WITH careers AS (
    SELECT player_id, count(points) AS n_scored,
        list(game_id ORDER BY season DESC, week DESC, game_id DESC) FILTER (points IS NOT NULL) AS game_ids,
        list(points ORDER BY season DESC, week DESC, game_id DESC) FILTER (points IS NOT NULL) AS scores
    FROM upsert_weekly_results
    GROUP BY player_id
)
SELECT player_id, n_scored, game_ids[1] AS last_game_id, scores[1] AS last_points, list_avg(scores[1:3]) AS form_points
FROM careers
