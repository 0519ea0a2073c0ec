SELECT result.player_id, result.game_id, result.season, result.week, league_id, salary, points,
    box.season IS NOT NULL AS has_stats, passing_yards, carries, rushing_yards, receptions, receiving_yards,
    spell.season IS NOT NULL AS has_roster, player_name, spell.team AS roster_team, years_exp
FROM upsert_weekly_results AS result
LEFT JOIN games USING (game_id)
LEFT JOIN (SELECT DISTINCT * FROM player_stats) AS box USING (player_id, game_id)
ASOF LEFT JOIN rosters AS spell
    ON result.player_id = spell.player_id AND result.season = spell.season AND result.week >= spell.from_week
