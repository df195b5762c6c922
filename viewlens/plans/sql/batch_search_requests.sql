-- Every logged name search against the weekly top-1000 leaderboard.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
totals AS (SELECT user_id, user_name, CAST(ROUND(SUM(viewer_count) * 0.25) AS BIGINT) AS hours_watched FROM silver WHERE "timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00' GROUP BY ALL),
board AS (
    SELECT user_name,
           ROW_NUMBER() OVER (ORDER BY hours_watched DESC NULLS LAST, user_id ASC NULLS FIRST, user_name ASC NULLS FIRST) AS position
    FROM totals
    QUALIFY position <= 1000
)
SELECT r.request_id, CAST(b.position AS INTEGER) AS position, b.user_name
FROM dashboard_requests r JOIN board b
  ON r.argument IS NULL OR r.argument = '' OR starts_with(lower(b.user_name), lower(r.argument))
WHERE r.view = 'streamer_list'
