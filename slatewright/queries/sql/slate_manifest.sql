WITH wanted AS (
    SELECT slate_id, count(*) AS n_pages, max(submitted_at) AS submitted_at
    FROM extract_slate_ids JOIN contest_pages USING (page_id)
    WHERE status = 'ok'
    GROUP BY slate_id
)
SELECT slate_id, 'https://play.lobby.example/players.csv?contestTypeId=21&draftGroupId=' || slate_id AS csv_url,
    n_pages,
    NOT EXISTS (
        FROM player_files AS files
        WHERE files.slate_id = wanted.slate_id AND http_status < 400 AND fetched_at >= submitted_at
    ) AS pending
FROM wanted
