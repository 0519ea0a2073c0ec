WITH named AS (
    SELECT slate_id, normalized_name, count(DISTINCT request_id) AS n_requests
    FROM parse_exclusions
    JOIN resolve_requests USING (request_id)
    JOIN available_names USING (slate_id, normalized_name)
    WHERE normalized_name <> ''
    GROUP BY ALL
)
SELECT slate_id, row_number() OVER (PARTITION BY slate_id ORDER BY n_requests DESC, normalized_name)::INT AS name_rank,
    normalized_name, n_requests, n_requests / all_requests AS request_share
FROM named JOIN (SELECT slate_id, count(*) AS all_requests FROM resolve_requests GROUP BY ALL) USING (slate_id)
QUALIFY name_rank <= 5
