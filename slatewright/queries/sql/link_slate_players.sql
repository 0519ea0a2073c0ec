WITH identities AS (
    SELECT team, normalized_name, count(DISTINCT player_id) AS matches,
        CASE WHEN matches = 1 THEN min(player_id) END AS player_id
    FROM rosters JOIN match_keys ON player_name = name
    WHERE season = (SELECT max(season) FROM rosters) AND normalized_name <> ''
    GROUP BY team, normalized_name
)
SELECT slate_id, row_ord, coalesce(matches, 0)::INT AS n_candidates, player_id,
    least(coalesce(n_scored, 0), 3)::INT AS n_games, form_points
FROM clean_players
LEFT JOIN match_keys USING (name)
LEFT JOIN identities USING (team, normalized_name)
LEFT JOIN stream_player_form USING (player_id)
