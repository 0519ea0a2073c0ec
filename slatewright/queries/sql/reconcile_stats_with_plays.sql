WITH compared AS (
    SELECT game_id, player_id, box.season IS NOT NULL AS has_box,
        unnest(['carries', 'targets', 'receptions', 'rushing_yards', 'receiving_yards']) AS statistic,
        unnest([box.carries, box.targets, box.receptions, box.rushing_yards, box.receiving_yards]) AS listed,
        unnest([log.carries, log.targets, log.receptions, log.rushing_yards, log.receiving_yards]) AS counted
    FROM (SELECT DISTINCT * FROM player_stats WHERE game_id IN (SELECT game_id FROM plays)) AS box
    FULL JOIN play_usage_features AS log USING (game_id, player_id)
)
SELECT game_id, player_id, statistic, listed::BIGINT AS box_value, coalesce(counted, 0) AS play_value,
    CASE WHEN NOT has_box THEN 'no_box_score' WHEN listed IS NULL THEN 'null_value' ELSE 'differs' END AS reason
FROM compared
WHERE coalesce(listed, 0) <> coalesce(counted, 0)
