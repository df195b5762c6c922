-- The daily top-eight-plus-Other share chart after every scheduled refresh of the past week.
WITH refreshes AS (
    SELECT timezone('America/Chicago', CAST(d AS TIMESTAMP) + t) AS r
    FROM range(DATE '2024-03-03', DATE '2024-03-13', INTERVAL 1 DAY) AS days(d),
         (VALUES (INTERVAL '00:10:01'), (INTERVAL '06:10:01'), (INTERVAL '12:10:01'), (INTERVAL '18:10:01')) AS times(t)
    WHERE timezone('America/Chicago', CAST(d AS TIMESTAMP) + t) BETWEEN TIMESTAMPTZ '2024-03-04 06:10:01+00' AND TIMESTAMPTZ '2024-03-11 05:10:01+00'
),
valid AS (
    SELECT * FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
gold AS (
    SELECT r.r AS as_of, v."timestamp", v.game_id, v.game_name, COUNT(v.user_id) AS total_streamers, SUM(v.viewer_count) AS total_viewer_count
    FROM refreshes r JOIN valid v
      ON v.landed_at <= r.r AND v."timestamp" <= r.r AND v."timestamp" >= r.r - INTERVAL 1 DAY
     AND CAST(timezone('UTC', v."timestamp") AS DATE) >= CAST(timezone('UTC', r.r) AS DATE) - 7
    GROUP BY ALL
),
totals AS (
    SELECT as_of, game_id, game_name, CAST(ROUND(SUM(total_viewer_count) * 0.25) AS BIGINT) AS hours_watched,
           SUM(total_viewer_count) AS viewer_sum
    FROM gold GROUP BY ALL
),
board AS (
    SELECT as_of, game_name AS name, COALESCE(hours_watched, 0) AS h,
           ROW_NUMBER() OVER (PARTITION BY as_of ORDER BY hours_watched DESC NULLS LAST, game_id ASC NULLS FIRST,
                              game_name ASC NULLS FIRST) AS position
    FROM totals
),
top AS (SELECT * FROM board WHERE position <= 8),
site AS (SELECT as_of, COALESCE(CAST(ROUND(SUM(viewer_sum) * 0.25) AS BIGINT), 0) AS site FROM totals GROUP BY as_of),
used AS (SELECT as_of, COUNT(*) AS k, SUM(h) AS used FROM top GROUP BY as_of)
SELECT as_of, CAST(position AS INTEGER) AS position, name, CAST(h AS BIGINT) AS hours_watched FROM top
UNION ALL
SELECT s.as_of, CAST(COALESCE(u.k, 0) + 1 AS INTEGER), 'Other', CAST(s.site - COALESCE(u.used, 0) AS BIGINT)
FROM site s LEFT JOIN used u ON u.as_of = s.as_of
