-- Site audience by local hour of day (America/Chicago).
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
snaps AS (SELECT "timestamp", SUM(viewer_count) AS v FROM silver GROUP BY ALL)
SELECT CAST(hour(timezone('America/Chicago', "timestamp")) AS INTEGER) AS local_hour, COUNT(*) AS snapshots,
       AVG(v) AS avg_viewers, CAST(MAX(v) AS BIGINT) AS max_viewers
FROM snaps GROUP BY ALL
