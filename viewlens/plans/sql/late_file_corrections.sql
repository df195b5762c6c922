-- The daily game ranking as published at every scheduled refresh, and as it is once all files have landed.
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
seen AS (
    SELECT r.r AS as_of, v.landed_at <= r.r AS landed, v.game_id, v.game_name, v.viewer_count
    FROM refreshes r JOIN valid v ON v."timestamp" <= r.r AND v."timestamp" >= r.r - INTERVAL 1 DAY
),
published AS (
    SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY as_of ORDER BY hours DESC NULLS LAST) AS INTEGER) AS rank
    FROM (SELECT as_of, game_id, game_name, CAST(ROUND(SUM(viewer_count) * 0.25) AS BIGINT) AS hours FROM seen WHERE landed GROUP BY ALL)
),
final AS (
    SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY as_of ORDER BY hours DESC NULLS LAST) AS INTEGER) AS rank
    FROM (SELECT as_of, game_id, game_name, CAST(ROUND(SUM(viewer_count) * 0.25) AS BIGINT) AS hours FROM seen GROUP BY ALL)
)
SELECT f.as_of, f.game_id, f.game_name, p.hours AS published_hours, f.hours AS final_hours,
       COALESCE(f.hours, 0) - COALESCE(p.hours, 0) AS correction, p.rank AS published_rank, f.rank AS final_rank
FROM final f LEFT JOIN published p
  ON p.as_of = f.as_of AND p.game_id IS NOT DISTINCT FROM f.game_id AND p.game_name IS NOT DISTINCT FROM f.game_name
