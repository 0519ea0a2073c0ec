WITH counts AS (
    SELECT slate_id, count(*) AS n_rows,
        count(*) FILTER (available) AS n_available,
        count(*) FILTER (available AND salary IS NULL) AS n_bad_salary,
        count(*) FILTER (available AND avg_points IS NULL) AS n_bad_points,
        count(salary + avg_points) FILTER (available) AS n_usable
    FROM listed_players
    GROUP BY slate_id
), prices AS (
    SELECT slate_id,
        list(salary ORDER BY salary) FILTER (position = 'QB') AS qb,
        list(salary ORDER BY salary) FILTER (position = 'RB') AS rb,
        list(salary ORDER BY salary) FILTER (position = 'WR') AS wr,
        list(salary ORDER BY salary) FILTER (position = 'TE') AS te,
        list(salary ORDER BY salary) FILTER (position = 'DST') AS dst
    FROM clean_players
    GROUP BY slate_id
)
SELECT counts.*, n_usable > 0 AS can_fit,
    qb[1] + dst[1] + rb[1] + rb[2] + wr[1] + wr[2] + wr[3] + te[1] + least(rb[3], wr[4], te[2]) AS cheapest_roster,
    coalesce(cheapest_roster <= 50000, false) AS can_field
FROM counts LEFT JOIN prices USING (slate_id)
