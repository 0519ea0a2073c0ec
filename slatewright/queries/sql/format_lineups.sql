SELECT lineup_id,
    string_agg(coalesce(name, 'null') || ' (' || coalesce(position, 'null') || ')', ', ' ORDER BY row_ord)
        AS members_text,
    round(sum(avg_points::VARCHAR::DECIMAL(30, 12)), 2)::VARCHAR AS points_text,
    '$' || rtrim(rtrim(sum(salary::VARCHAR::DECIMAL(30, 12))::VARCHAR, '0'), '.') AS salary_text
FROM lineup_members
GROUP BY lineup_id
