WITH totals AS (
    SELECT lineup_id, count(*) AS members, sum(salary) AS salary, sum(avg_points) AS points,
        string_agg(coalesce(position, '?'), '|' ORDER BY position) AS positions
    FROM lineup_members
    GROUP BY lineup_id
)
SELECT lineup_id, slate_id, coalesce(len(member_rows), 0)::INT AS n_listed, coalesce(members, 0)::INT AS n_members,
    coalesce(salary, 0) AS total_salary, coalesce(points, 0) AS total_points,
    n_listed = 9 AND n_members = 9 AS size_ok,
    round(total_salary, 6) <= 50000 AS cap_ok,
    coalesce(positions, '') IN (
        'DST|QB|RB|RB|RB|TE|WR|WR|WR', 'DST|QB|RB|RB|TE|TE|WR|WR|WR', 'DST|QB|RB|RB|TE|WR|WR|WR|WR'
    ) AS positions_ok,
    size_ok AND cap_ok AND positions_ok AS legal
FROM saved_lineups LEFT JOIN totals USING (lineup_id)
