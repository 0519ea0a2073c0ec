SELECT page_id, link.slate_id, file_id, (epoch_us(fetched_at) - epoch_us(submitted_at)) // 1000000 AS wait_seconds
FROM extract_slate_ids AS link
JOIN contest_pages USING (page_id)
LEFT JOIN player_files AS download
    ON download.slate_id = link.slate_id AND download.http_status < 400
    AND epoch_us(fetched_at) - epoch_us(submitted_at) BETWEEN 0 AND 86400000000
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY fetched_at, file_id) = 1
