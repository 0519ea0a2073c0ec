SELECT table_name, season, count(*) AS n_read, count(DISTINCT content) AS n_stored, count(DISTINCT id) AS n_keys
FROM (
    SELECT 'weekly_results' AS table_name, season, player_id AS id, t::VARCHAR AS content FROM weekly_results AS t
    UNION ALL SELECT 'player_stats', season, player_id, t::VARCHAR FROM player_stats AS t
    UNION ALL SELECT 'rosters', season, player_id, t::VARCHAR FROM rosters AS t
    UNION ALL SELECT 'plays', season, game_id, t::VARCHAR FROM plays AS t
)
GROUP BY ALL
