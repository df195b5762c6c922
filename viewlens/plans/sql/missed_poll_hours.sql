-- Measured hours per game, and those of missed polls by interpolation over each gap.
WITH silver AS (
    SELECT "timestamp", viewer_count, user_id, game_name, game_id
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
gold AS (SELECT "timestamp", game_id, game_name, SUM(viewer_count) AS viewers FROM silver GROUP BY ALL),
polls AS (SELECT DISTINCT "timestamp" FROM stream_snapshots WHERE "timestamp" IS NOT NULL),
pairs AS (SELECT "timestamp" AS gap_start, LEAD("timestamp") OVER (ORDER BY "timestamp") AS gap_end FROM polls),
gaps AS (
    SELECT gap_start, gap_end, ROUND((epoch_us(gap_end) - epoch_us(gap_start)) / 900000000.0) - 1 AS missed
    FROM pairs WHERE epoch_us(gap_end) - epoch_us(gap_start) > 1200000000
),
games AS (SELECT game_id, game_name, COALESCE(SUM(viewers), 0) * 0.25 AS measured_hours FROM gold GROUP BY ALL),
estimates AS (
    SELECT g.game_id, g.game_name, SUM(missed * (COALESCE(a.viewers, 0) + COALESCE(b.viewers, 0)) / 2) * 0.25 AS missed_hours
    FROM games g CROSS JOIN gaps
    LEFT JOIN gold a ON a."timestamp" = gap_start AND a.game_id IS NOT DISTINCT FROM g.game_id AND a.game_name IS NOT DISTINCT FROM g.game_name
    LEFT JOIN gold b ON b."timestamp" = gap_end AND b.game_id IS NOT DISTINCT FROM g.game_id AND b.game_name IS NOT DISTINCT FROM g.game_name
    GROUP BY ALL
)
SELECT g.game_id, g.game_name, CAST(measured_hours AS DOUBLE) AS measured_hours, CAST(COALESCE(missed_hours, 0) AS DOUBLE) AS missed_hours
FROM games g
LEFT JOIN estimates e ON e.game_id IS NOT DISTINCT FROM g.game_id AND e.game_name IS NOT DISTINCT FROM g.game_name
