SELECT season, defense, play_type, count(*) AS n_plays, count(DISTINCT game_id) AS n_games,
    coalesce(sum(yards), 0)::BIGINT AS yards_allowed, count(*) FILTER (touchdown) AS touchdowns_allowed,
    yards_allowed / n_plays AS yards_per_play
FROM (SELECT DISTINCT * FROM plays)
WHERE defense IS NOT NULL AND play_type IN ('pass', 'run')
GROUP BY season, defense, play_type
