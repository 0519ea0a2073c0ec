SELECT request_id, ordinal, slate_id, typed_name, normalized_name
FROM parse_exclusions
JOIN resolve_requests USING (request_id)
ANTI JOIN available_names USING (slate_id, normalized_name)
WHERE slate_id IN (SELECT slate_id FROM available_names)
