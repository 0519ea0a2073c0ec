SELECT lineup_id, row_ord, row_number() OVER (PARTITION BY lineup_id ORDER BY row_ord)::INT AS member_no,
    slate_id, name, position, team, salary, avg_points
FROM (SELECT DISTINCT lineup_id, slate_id, unnest(member_rows) AS row_ord FROM saved_lineups)
JOIN clean_players USING (slate_id, row_ord)
