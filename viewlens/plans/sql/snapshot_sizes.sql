-- Capture health per poll.
SELECT "timestamp", COUNT(*) AS "rows", COUNT(DISTINCT stream_id) AS streams, COUNT(*) - COUNT(DISTINCT stream_id) AS repeats,
       CAST(SUM(viewer_count) AS BIGINT) AS total_viewers, COUNT(DISTINCT landed_at) AS files,
       MIN(landed_at) AS first_landed, MAX(landed_at) AS last_landed
FROM stream_snapshots WHERE "timestamp" IS NOT NULL GROUP BY "timestamp"
