WITH looks AS (
    SELECT DISTINCT *, rusher_id AS player_id FROM plays WHERE play_type = 'run' AND rusher_id IS NOT NULL
    UNION ALL
    SELECT DISTINCT *, receiver_id FROM plays WHERE play_type = 'pass' AND receiver_id IS NOT NULL
)
SELECT game_id, player_id,
    count(*) FILTER (play_type = 'run') AS carries,
    count(*) FILTER (play_type = 'pass') AS targets,
    count(*) FILTER (play_type = 'pass' AND complete) AS receptions,
    coalesce(sum(yards) FILTER (play_type = 'run'), 0)::BIGINT AS rushing_yards,
    coalesce(sum(yards) FILTER (play_type = 'pass' AND complete), 0)::BIGINT AS receiving_yards,
    count(*) FILTER (yards_to_goal <= 20) AS red_zone_looks,
    count(*) FILTER (touchdown) AS touchdowns,
    count(*) / sum(count(*)) OVER (PARTITION BY game_id) AS game_share
FROM looks
GROUP BY game_id, player_id
