-- The ten most watched games of the week within each language.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
per_game AS (SELECT language, game_id, game_name, CAST(ROUND(SUM(viewer_count) * 0.25) AS BIGINT) AS hours_watched FROM silver WHERE "timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00' GROUP BY ALL),
ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY language ORDER BY hours_watched DESC NULLS LAST,
                                       game_id ASC NULLS FIRST, game_name ASC NULLS FIRST) AS INTEGER) AS position
    FROM per_game
)
SELECT language, position, game_id, game_name, hours_watched FROM ranked WHERE position <= 10
