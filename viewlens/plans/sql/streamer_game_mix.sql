-- Each channel's weekly hours split across its games.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
per_game AS (
    SELECT user_id, game_id, game_name, SUM(viewer_count) AS s
    FROM silver WHERE "timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND user_id IS NOT NULL GROUP BY ALL
)
SELECT user_id, game_id, game_name, CAST(ROUND(s * 0.25) AS BIGINT) AS hours_watched,
       CAST(s AS DOUBLE) / NULLIF(CAST(SUM(s) OVER (PARTITION BY user_id) AS DOUBLE), 0) AS share
FROM per_game
