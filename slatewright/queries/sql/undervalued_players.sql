WITH surpluses AS (
    SELECT players.*, players.avg_points - predicted_points AS surplus
    FROM clean_players AS players JOIN fit_linear USING (slate_id, row_ord)
    WHERE position IN ('QB', 'RB', 'WR', 'TE', 'DST')
)
SELECT slate_id, position,
    row_number() OVER (PARTITION BY slate_id, position ORDER BY round(surplus, 6) DESC, row_ord)::INT AS value_rank,
    row_ord, name, salary, avg_points, surplus
FROM surpluses
QUALIFY value_rank <= 5
