SELECT request_id, row_ord, slate_id, name, position, salary, avg_points
FROM (SELECT DISTINCT request_id, slate_id FROM lineup_requests)
JOIN clean_players USING (slate_id)
LEFT JOIN match_keys USING (name)
ANTI JOIN parse_exclusions USING (request_id, normalized_name)
