-- Audience change of every broadcast between consecutive polls.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
polls AS (SELECT stream_id, "timestamp", CAST(MAX(viewer_count) AS BIGINT) AS viewers FROM silver GROUP BY ALL),
steps AS (
    SELECT stream_id, "timestamp", LAG("timestamp") OVER w AS prev_timestamp, viewers, LAG(viewers) OVER w AS prev_viewers
    FROM polls WINDOW w AS (PARTITION BY stream_id ORDER BY "timestamp")
)
SELECT stream_id, "timestamp", prev_timestamp, viewers, prev_viewers, viewers - prev_viewers AS delta
FROM steps WHERE prev_timestamp IS NOT NULL
