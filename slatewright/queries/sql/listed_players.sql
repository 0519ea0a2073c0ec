-- Every listed row with its availability, and its salary and points where they are numbers.
SELECT * EXCLUDE (salary_text, number),
    NOT coalesce(contains(game_info, 'In Progress'), false) AS available,
    CASE WHEN regexp_full_match(salary_text, number) AND isfinite(try_cast(salary_text AS DOUBLE))
        THEN try_cast(salary_text AS DOUBLE) END AS salary,
    CASE WHEN regexp_full_match(avg_points_raw, number) AND isfinite(try_cast(avg_points_raw AS DOUBLE))
        THEN try_cast(avg_points_raw AS DOUBLE) END AS avg_points
FROM (
    SELECT *, replace(salary_raw, ',', '') AS salary_text,
        '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*' AS number
    FROM slate_players
)
