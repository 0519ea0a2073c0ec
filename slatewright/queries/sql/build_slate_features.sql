WITH labelled AS (
    SELECT game_id,
        away_team || '@' || home_team || ' ' || strftime(timezone('America/New_York', kickoff_at), '%m/%d/%Y') AS label
    FROM games
), named AS (
    SELECT game_info, min(game_id) AS game_id
    FROM (SELECT DISTINCT game_info FROM slate_players) JOIN labelled ON starts_with(game_info, label)
    GROUP BY game_info
), coming AS (
    SELECT listed.*, player_id, game_id, season, week, league_id,
        CASE listed.team WHEN home_team THEN away_team WHEN away_team THEN home_team END AS opponent
    FROM clean_players AS listed
    JOIN slate_players USING (slate_id, row_ord)
    JOIN link_slate_players USING (slate_id, row_ord)
    LEFT JOIN named USING (game_info)
    LEFT JOIN games USING (game_id)
), form AS (
    SELECT asked.player_id, asked.game_id,
        list(points ORDER BY past.season DESC, past.week DESC, past.game_id DESC)[:3] AS scores,
        arg_max(past.game_id, (past.season, past.week, past.game_id)) AS last_game_id
    FROM (SELECT DISTINCT player_id, game_id, season, week FROM coming) AS asked
    JOIN upsert_weekly_results AS past ON past.player_id = asked.player_id AND past.game_id <> asked.game_id
    WHERE points IS NOT NULL AND (past.season, past.week, past.game_id) < (asked.season, asked.week, asked.game_id)
    GROUP BY ALL
), readings AS (
    SELECT report.*
    FROM weather_reports AS report JOIN games USING (game_id)
    WHERE observed_at <= kickoff_at
    QUALIFY row_number() OVER (PARTITION BY game_id ORDER BY observed_at DESC) = 1
)
SELECT slate_id, row_ord, coming.player_id, coming.game_id, coming.opponent,
    coalesce(position_code, -1) AS position_code, salary,
    coalesce(list_avg(scores), 0) AS form_points, coalesce(scores[1] - scores[2], 0) AS form_change,
    coalesce(1000 * form_points / nullif(salary, 0), 0) AS form_per_1000,
    coalesce(box.carries::BIGINT + box.receptions, 0) AS last_touches,
    coalesce(defense_rank, 0) AS opponent_rank, coalesce(years_exp, 0) AS years_exp,
    coalesce(temperature_f, 60) AS temperature_f, coalesce(wind_mph, 0) AS wind_mph
FROM coming
LEFT JOIN form USING (player_id, game_id)
LEFT JOIN readings USING (game_id)
LEFT JOIN (SELECT DISTINCT position, position_code FROM encode_positions) USING (position)
LEFT JOIN (SELECT DISTINCT * FROM player_stats) AS box
    ON box.player_id = coming.player_id AND box.game_id = last_game_id
LEFT JOIN opponent_ranks AS ranks
    ON ranks.season = coming.season - 1 AND ranks.league_id = coming.league_id
    AND ranks.position = coming.position AND ranks.opponent = coming.opponent
ASOF LEFT JOIN rosters AS spell
    ON coming.player_id = spell.player_id AND coming.season = spell.season AND coming.week >= spell.from_week
