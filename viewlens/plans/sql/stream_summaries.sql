-- One summary row per broadcast over the whole history.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
)
SELECT stream_id, MIN(user_id) AS user_id, MIN(started_at) AS started_at, MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen,
       COUNT(DISTINCT "timestamp") AS snapshots, CAST(MAX(viewer_count) AS BIGINT) AS peak_viewers, AVG(viewer_count) AS avg_viewers,
       CAST(ROUND(SUM(viewer_count) * 0.25) AS BIGINT) AS hours_watched, COUNT(DISTINCT game_id) AS games
FROM silver GROUP BY stream_id
