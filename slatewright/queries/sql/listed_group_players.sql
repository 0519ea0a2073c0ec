SELECT slate_id, row_ord, n_listings, position, name, salary_raw, game_info, team, avg_points_raw
FROM slate_players
JOIN (SELECT slate_id, count(*) AS n_listings FROM listing_draft_groups WHERE ordinal = 0 GROUP BY ALL) USING (slate_id)
