SELECT slate_id, row_ord, slot, position, salary, avg_points,
    rank() OVER (PARTITION BY slate_id, slot ORDER BY avg_points DESC) AS slot_rank
FROM (
    SELECT *, position AS slot FROM clean_players WHERE position IN ('QB', 'RB', 'WR', 'TE', 'DST')
    UNION ALL
    SELECT *, 'FLEX' FROM clean_players WHERE position IN ('RB', 'WR', 'TE')
)
