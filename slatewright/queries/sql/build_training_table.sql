WITH results AS (
    SELECT *, lag(CASE WHEN points IS NOT NULL THEN game_id END IGNORE NULLS)
        OVER (PARTITION BY player_id ORDER BY season, week, game_id) AS last_game_id
    FROM upsert_weekly_results
)
SELECT result.player_id, result.game_id, result.season, result.week,
    coalesce(position_code, -1) AS position_code, result.salary,
    coalesce(form_points, 0) AS form_points, coalesce(form_change, 0) AS form_change,
    coalesce(1000 * form_points / nullif(result.salary, 0), 0) AS form_per_1000,
    coalesce(box.carries::BIGINT + box.receptions, 0) AS last_touches,
    coalesce(defense_rank, 0) AS opponent_rank, coalesce(years_exp, 0) AS years_exp,
    coalesce(temperature_f, 60) AS temperature_f, coalesce(wind_mph, 0) AS wind_mph, result.points
FROM results AS result
JOIN encode_positions USING (player_id, game_id)
JOIN recent_form USING (player_id, game_id)
JOIN attach_weather USING (player_id, game_id)
JOIN merge_history AS merged USING (player_id, game_id)
LEFT JOIN (SELECT DISTINCT * FROM player_stats) AS box
    ON box.player_id = result.player_id AND box.game_id = last_game_id
LEFT JOIN opponent_ranks AS ranks
    ON ranks.season = result.season - 1 AND ranks.league_id = merged.league_id
    AND ranks.position = result.position AND ranks.opponent = result.opponent
WHERE result.points IS NOT NULL AND result.salary IS NOT NULL
