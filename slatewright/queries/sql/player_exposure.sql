SELECT slate_id, row_ord, name, position, salary, count(*) AS n_lineups, count(*) / min(n_legal) AS exposure
FROM lineup_members
JOIN (SELECT lineup_id, count(*) OVER (PARTITION BY slate_id) AS n_legal FROM validate_lineups WHERE legal)
    USING (lineup_id)
GROUP BY ALL
