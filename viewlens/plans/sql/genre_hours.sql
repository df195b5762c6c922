-- Hours watched per catalog genre over the trailing week.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
week AS (SELECT * FROM silver WHERE "timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00'),
genred AS (
    SELECT unnest(CASE WHEN len(list_distinct(c.genres)) > 0 THEN list_distinct(c.genres) ELSE [NULL::VARCHAR] END) AS genre,
           w.game_id, w.user_id, w.viewer_count
    FROM week w LEFT JOIN game_catalog c ON w.game_id = c.game_id
)
SELECT genre, CAST(ROUND(SUM(viewer_count) * 0.25) AS BIGINT) AS hours_watched, COUNT(DISTINCT game_id) AS games, COUNT(DISTINCT user_id) AS streamers
FROM genred GROUP BY ALL
