-- Delay between each poll and the arrival of its files.
SELECT "timestamp", landed_at, COUNT(*) AS "rows",
       CAST(floor((epoch_us(landed_at) - epoch_us("timestamp")) / 1000000.0) AS BIGINT) AS lag_seconds,
       floor((epoch_us(landed_at) - epoch_us("timestamp")) / 1000000.0) > 3600 AS is_late
FROM stream_snapshots WHERE "timestamp" IS NOT NULL GROUP BY ALL
