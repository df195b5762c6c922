-- Per game and poll, hours watched over the 24 hours ending at the poll.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
gold AS (
    SELECT "timestamp", game_id, game_name, COUNT(user_id) AS total_streamers, SUM(viewer_count) AS total_viewer_count
    FROM silver GROUP BY ALL
)
SELECT g."timestamp", g.game_id, g.game_name, CAST(ROUND(SUM(h.total_viewer_count) * 0.25) AS BIGINT) AS hours_24h,
       COUNT(*) AS snapshots_24h
FROM gold g JOIN gold h
  ON g.game_id IS NOT DISTINCT FROM h.game_id AND g.game_name IS NOT DISTINCT FROM h.game_name
 AND h."timestamp" > g."timestamp" - INTERVAL 24 HOUR AND h."timestamp" <= g."timestamp"
GROUP BY g."timestamp", g.game_id, g.game_name
