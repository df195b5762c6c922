-- Record fields beyond the declared record ('extra') or missing from records ('missing').
WITH records AS (
    SELECT unnest(CAST(json_extract(body, '$.data') AS JSON[])) AS r FROM response_pages
),
keys AS (SELECT list_distinct(json_keys(r)) AS k FROM records),
declared AS (
    SELECT unnest(['id', 'user_id', 'user_login', 'user_name', 'game_id', 'game_name', 'type', 'title',
                   'viewer_count', 'started_at', 'language', 'thumbnail_url', 'tags', 'is_mature']) AS field
)
SELECT field, 'extra' AS status, COUNT(*) AS records
FROM (SELECT unnest(k) AS field FROM keys)
WHERE field NOT IN (SELECT field FROM declared)
GROUP BY field
UNION ALL
SELECT d.field, 'missing', COUNT(*)
FROM keys, declared d
WHERE NOT list_contains(k, d.field)
GROUP BY d.field
