SELECT slate_id, make_timestamp(epoch_us(saved_at) // 3600000000 * 3600000000) AS hour_start,
    count(*) AS n_saved, count(*) FILTER (legal) AS n_legal, count(*) FILTER (NOT cap_ok) AS n_over_cap,
    max(total_points) FILTER (legal) AS best_points
FROM validate_lineups JOIN saved_lineups USING (lineup_id, slate_id)
GROUP BY ALL
