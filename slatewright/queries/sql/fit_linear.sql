WITH lines AS (
    SELECT slate_id,
        CASE WHEN min(salary) < max(salary) THEN regr_slope(avg_points, salary) ELSE 0 END AS slope,
        avg(avg_points) - slope * avg(salary) AS intercept
    FROM clean_players
    GROUP BY slate_id
)
SELECT slate_id, row_ord, salary, avg_points, slope, intercept, intercept + slope * salary AS predicted_points
FROM clean_players JOIN lines USING (slate_id)
