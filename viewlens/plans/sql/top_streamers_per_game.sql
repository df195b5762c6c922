-- The ten most watched channels of the week within each game.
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
    SELECT game_id, game_name, user_id, user_name, CAST(ROUND(SUM(viewer_count) * 0.25) AS BIGINT) AS hours_watched, CAST(MAX(viewer_count) AS BIGINT) AS max_viewers
    FROM silver WHERE "timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00' GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY game_id, game_name ORDER BY hours_watched DESC NULLS LAST,
                                       user_id ASC NULLS FIRST, user_name ASC NULLS FIRST) AS INTEGER) AS position
    FROM per_user
)
SELECT game_id, game_name, position, user_id, user_name, hours_watched, max_viewers FROM ranked WHERE position <= 10
