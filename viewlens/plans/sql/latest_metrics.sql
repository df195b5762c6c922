-- Viewers, streams and distinct games of the newest snapshot in silver.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
)
SELECT CAST(SUM(viewer_count) AS BIGINT) AS total_viewers, COUNT(stream_id) AS total_streams,
       COUNT(DISTINCT game_id) AS unique_games
FROM silver WHERE "timestamp" = (SELECT MAX("timestamp") FROM silver)
