-- Hours watched per game in the week before as_of against the week ahead of it, and why they differ.
WITH silver AS (
    SELECT "timestamp", viewer_count, user_id, game_name, game_id
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
weeks AS (
    SELECT game_id, viewer_count, "timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AS is_now
    FROM silver
    WHERE "timestamp" >= TIMESTAMPTZ '2024-02-26 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2024-03-11 00:00:00+00'
      AND viewer_count IS NOT NULL
),
games AS (
    SELECT game_id, COUNT(*) FILTER (NOT is_now) AS samples_before, COUNT(*) FILTER (is_now) AS samples_now,
           COALESCE(SUM(viewer_count) FILTER (NOT is_now), 0) * 0.25::DOUBLE AS hours_before,
           COALESCE(SUM(viewer_count) FILTER (is_now), 0) * 0.25::DOUBLE AS hours_now
    FROM weeks GROUP BY game_id
),
means AS (
    SELECT *, CASE WHEN samples_before > 0 THEN hours_before / samples_before ELSE hours_now / samples_now END AS mean_before,
           CASE WHEN samples_now > 0 THEN hours_now / samples_now ELSE hours_before / samples_before END AS mean_now
    FROM games
)
SELECT game_id, samples_before, samples_now, hours_before, hours_now, hours_now - hours_before AS change,
       (samples_now - samples_before) * (mean_now + mean_before) / 2 AS by_streams,
       (mean_now - mean_before) * (samples_now + samples_before) / 2 AS by_audience
FROM means
