-- Breaks of more than 20 minutes between consecutive polls.
WITH polls AS (SELECT DISTINCT "timestamp" FROM stream_snapshots WHERE "timestamp" IS NOT NULL),
pairs AS (SELECT "timestamp" AS gap_start, LEAD("timestamp") OVER (ORDER BY "timestamp") AS gap_end FROM polls)
SELECT gap_start, gap_end,
       CAST(ROUND((epoch_us(gap_end) - epoch_us(gap_start)) / 900000000.0) AS BIGINT) - 1 AS missed_polls
FROM pairs WHERE epoch_us(gap_end) - epoch_us(gap_start) > 1200000000
