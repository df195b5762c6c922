-- Every logged viewer-series request: the week of totals before it.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
per_name AS (SELECT "timestamp", user_name, SUM(viewer_count) AS v FROM silver GROUP BY ALL),
site AS (SELECT "timestamp", SUM(v) AS v FROM per_name GROUP BY ALL),
asks AS (
    SELECT request_id, requested_at - INTERVAL 7 DAY AS start, NULLIF(argument, '') AS name
    FROM dashboard_requests WHERE view = 'viewers'
)
SELECT a.request_id, s."timestamp", strftime(timezone('UTC', s."timestamp"), '%b %-d %H:%M') AS label, CAST(s.v AS BIGINT) AS total_viewers
FROM asks a JOIN site s ON s."timestamp" >= a.start WHERE a.name IS NULL
UNION ALL
SELECT a.request_id, p."timestamp", strftime(timezone('UTC', p."timestamp"), '%b %-d %H:%M'), CAST(p.v AS BIGINT)
FROM asks a JOIN per_name p ON p.user_name = a.name AND p."timestamp" >= a.start
