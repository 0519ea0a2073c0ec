WITH found AS (
    SELECT *, try_cast(regexp_extract(array_to_string(regexp_extract_all(
        html, '(?is)<!--.*?(?:-->|$)|<script(?:\s(?:"[^"]*"|''[^'']*''|[^>])*?)?>(.*?)</script\s*>', 1
    ), ' '), 'draftGroupId":(\d+)', 1) AS BIGINT) AS id
    FROM contest_pages
)
SELECT page_id,
    CASE
        WHEN coalesce(contest_url, '') = '' THEN 'no_url'
        WHEN coalesce(http_status, 400) >= 400 THEN 'fetch_failed'
        WHEN id IS NULL THEN 'no_id'
        ELSE 'ok'
    END AS status,
    CASE WHEN status = 'ok' THEN 21 END AS contest_type_id,
    CASE WHEN status = 'ok' THEN id END AS slate_id
FROM found
