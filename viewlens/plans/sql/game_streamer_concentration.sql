-- Share of each game's weekly audience held by its top channel.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
per_user AS (
    SELECT game_id, game_name, user_id, SUM(viewer_count) AS s
    FROM silver WHERE "timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00' AND user_id IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY game_id, game_name ORDER BY s DESC NULLS LAST, user_id) AS r,
           COUNT(*) OVER (PARTITION BY game_id, game_name) AS channels,
           SUM(s) OVER (PARTITION BY game_id, game_name) AS total
    FROM per_user
)
SELECT game_id, game_name, channels, user_id AS top_user_id, CAST(s AS DOUBLE) / NULLIF(CAST(total AS DOUBLE), 0) AS top_share
FROM ranked WHERE r = 1
