-- Age of the newest stored poll behind each answer, through a result cache of two hours.
WITH RECURSIVE asks AS (
    SELECT request_id, requested_at, view,
           view || CASE WHEN view IN ('top_games', 'top_streamers', 'stream_metrics') THEN ':' || timescale
                        WHEN view IN ('viewers', 'streamer_list') AND argument IS NOT NULL THEN ':' || argument
                        ELSE '' END AS result
    FROM dashboard_requests
    WHERE view IN ('latest_metrics', 'viewers', 'streamer_list')
       OR (view IN ('top_games', 'top_streamers', 'stream_metrics') AND timescale IN ('Hour', 'Day', 'Week'))
),
direct AS (SELECT * FROM asks WHERE result <> 'top_streamers:Week'),
direct_stored AS (
    SELECT result, MIN(requested_at) AS stored_at FROM direct GROUP BY result
    UNION ALL
    SELECT d.result, MIN(d.requested_at)
    FROM direct_stored s JOIN direct d ON d.result = s.result AND d.requested_at >= s.stored_at + INTERVAL 2 HOUR
    GROUP BY d.result
),
direct_answers AS (
    SELECT d.*, s.stored_at,
           d.requested_at = s.stored_at AND d.request_id = MIN(d.request_id) OVER (PARTITION BY d.result, d.requested_at) AS missed
    FROM direct d ASOF JOIN direct_stored s ON d.result = s.result AND d.requested_at >= s.stored_at
),
board AS (
    SELECT request_id, requested_at, view FROM asks WHERE result = 'top_streamers:Week'
    UNION ALL
    SELECT request_id, requested_at, view FROM direct_answers WHERE view = 'streamer_list' AND missed
),
board_stored AS (
    SELECT MIN(requested_at) AS stored_at FROM board HAVING COUNT(*) > 0
    UNION ALL
    SELECT MIN(b.requested_at) FROM board_stored s JOIN board b ON b.requested_at >= s.stored_at + INTERVAL 2 HOUR
    HAVING COUNT(*) > 0
),
board_answers AS (
    SELECT b.*, s.stored_at,
           b.requested_at = s.stored_at AND b.request_id = MIN(b.request_id) OVER (PARTITION BY b.requested_at) AS missed
    FROM board b ASOF JOIN board_stored s ON b.requested_at >= s.stored_at
),
answers AS (
    SELECT request_id, requested_at, NOT missed AS hit, missed AS runs_query, stored_at AS queried_at
    FROM direct_answers WHERE view <> 'streamer_list'
    UNION ALL
    SELECT request_id, requested_at, NOT missed, missed, stored_at FROM board_answers WHERE view <> 'streamer_list'
    UNION ALL
    SELECT d.request_id, d.requested_at, NOT d.missed, d.missed AND b.missed, s.stored_at
    FROM direct_answers d
    ASOF JOIN board_stored s ON d.stored_at >= s.stored_at
    LEFT JOIN board_answers b ON b.request_id = d.request_id
    WHERE d.view = 'streamer_list'
),
refreshes AS (
    SELECT timezone('America/Chicago', CAST(d AS TIMESTAMP) + t) AS r
    FROM range(DATE '2024-02-20', DATE '2024-03-14', INTERVAL 1 DAY) AS days(d),
         (VALUES (INTERVAL '00:10:01'), (INTERVAL '06:10:01'), (INTERVAL '12:10:01'), (INTERVAL '18:10:01')) AS times(t)
),
landed AS (
    SELECT DISTINCT "timestamp", landed_at FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
),
arrived AS (SELECT l."timestamp", MIN(r) AS r FROM landed l JOIN refreshes ON r >= landed_at GROUP BY l."timestamp", landed_at),
newest AS (
    SELECT f.r, MAX(a."timestamp") AS newest_snapshot
    FROM refreshes f LEFT JOIN arrived a
      ON a.r <= f.r AND CAST(timezone('UTC', a."timestamp") AS DATE) >= CAST(timezone('UTC', a.r) AS DATE) - 7
    GROUP BY f.r
)
SELECT request_id, queried_at, n.r AS refreshed_at, newest_snapshot,
       CAST(floor((epoch_us(requested_at) - epoch_us(newest_snapshot)) / 1000000) AS BIGINT) AS age_seconds
FROM answers ASOF JOIN newest n ON queried_at >= n.r
