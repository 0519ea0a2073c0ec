SELECT slate_id, row_ord, position, salary, avg_points,
    CASE WHEN isfinite(avg_points / salary * 1000) THEN avg_points / salary * 1000 END AS points_per_1000,
    CASE WHEN isfinite(salary / avg_points) THEN salary / avg_points END AS salary_per_point
FROM clean_players
