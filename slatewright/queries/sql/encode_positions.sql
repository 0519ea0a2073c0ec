SELECT player_id, game_id, position,
    CASE WHEN position IS NOT NULL THEN list_position(known, position) - 1 END AS position_code,
    [coalesce(category = position, false)::INT FOR category IN known] AS one_hot
FROM (
    SELECT *, (SELECT list_sort(list_distinct(list(position))) FROM upsert_weekly_results) AS known
    FROM upsert_weekly_results
)
