-- Viewers per snapshot over the trailing week for the week's most watched streamer.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
top AS (
    SELECT user_name
    FROM silver
    WHERE "timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
    GROUP BY user_id, user_name
    ORDER BY ROUND(SUM(viewer_count) * 0.25) DESC NULLS LAST, user_id NULLS FIRST, user_name NULLS FIRST
    LIMIT 1
)
SELECT "timestamp", strftime(timezone('UTC', "timestamp"), '%b %-d %H:%M') AS label,
       CAST(SUM(viewer_count) AS BIGINT) AS total_viewers
FROM silver
WHERE "timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
  AND (SELECT coalesce(user_name, '') FROM top) IN ('', user_name)
GROUP BY "timestamp" ORDER BY "timestamp"
