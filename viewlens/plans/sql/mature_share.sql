-- Share of weekly hours watched on mature-flagged streams.
WITH valid AS (
    SELECT *
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
week AS (SELECT * FROM valid WHERE "timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00')
SELECT is_mature, CAST(ROUND(SUM(viewer_count) * 0.25) AS BIGINT) AS hours_watched,
       CAST(SUM(viewer_count) AS DOUBLE) / NULLIF(CAST((SELECT SUM(viewer_count) FROM week) AS DOUBLE), 0) AS share,
       COUNT(DISTINCT user_id) AS streamers
FROM week GROUP BY ALL
