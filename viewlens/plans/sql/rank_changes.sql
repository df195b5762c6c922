-- Each game's daily rank at every refresh but the first, with its rank at the previous refresh.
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
    SELECT as_of, game_id, game_name, CAST(ROUND(SUM(total_viewer_count) * 0.25) AS BIGINT) AS hours_watched
    FROM gold GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY as_of ORDER BY hours_watched DESC NULLS LAST) AS INTEGER) AS rank_by_hours_watched,
           CAST(ROW_NUMBER() OVER (PARTITION BY as_of ORDER BY hours_watched DESC NULLS LAST, game_id ASC NULLS FIRST,
                                   game_name ASC NULLS FIRST) AS INTEGER) AS position,
           DENSE_RANK() OVER (ORDER BY as_of) AS i
    FROM totals
),
refresh_index AS (SELECT r, ROW_NUMBER() OVER (ORDER BY r) AS i FROM refreshes)
SELECT c.as_of, c.game_id, c.game_name, c.rank_by_hours_watched AS rank, p.rank_by_hours_watched AS prev_rank,
       p.rank_by_hours_watched - c.rank_by_hours_watched AS moved
FROM ranked c
JOIN refresh_index ci ON ci.r = c.as_of
LEFT JOIN ranked p ON p.as_of = (SELECT r FROM refresh_index WHERE i = ci.i - 1)
 AND p.game_id IS NOT DISTINCT FROM c.game_id AND p.game_name IS NOT DISTINCT FROM c.game_name
WHERE ci.i > 1
