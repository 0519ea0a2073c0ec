SELECT request_id, ordinal, typed.normalized_name, listed.normalized_name AS suggestion,
    levenshtein(typed.normalized_name, listed.normalized_name)::INT AS distance
FROM unmatched_exclusions AS typed
LEFT JOIN available_names AS listed
    ON typed.slate_id = listed.slate_id AND typed.normalized_name <> '' AND listed.normalized_name <> ''
    AND levenshtein(typed.normalized_name, listed.normalized_name) <= 2
QUALIFY row_number() OVER (PARTITION BY request_id, ordinal ORDER BY distance, suggestion) = 1
