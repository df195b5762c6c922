-- Per UTC day, the poll with the most concurrent viewers.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
snaps AS (SELECT "timestamp", SUM(viewer_count) AS v, COUNT(*) AS n FROM silver GROUP BY ALL),
ranked AS (
    SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, "timestamp", v, n,
           ROW_NUMBER() OVER (PARTITION BY CAST(timezone('UTC', "timestamp") AS DATE) ORDER BY v DESC NULLS LAST, "timestamp") AS r,
           COUNT(*) OVER (PARTITION BY CAST(timezone('UTC', "timestamp") AS DATE)) AS snapshots
    FROM snaps
)
SELECT day, "timestamp" AS peak_at, CAST(v AS BIGINT) AS peak_viewers, n AS streams, snapshots FROM ranked WHERE r = 1
