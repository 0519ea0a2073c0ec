WITH readings AS (
    SELECT report.*
    FROM weather_reports AS report JOIN games USING (game_id)
    WHERE observed_at <= kickoff_at
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY observed_at DESC) = 1
)
SELECT player_id, game_id, roof, observed_at IS NOT NULL AS has_reading, temperature_f, wind_mph, sky
FROM upsert_weekly_results LEFT JOIN games USING (game_id) LEFT JOIN readings USING (game_id)
