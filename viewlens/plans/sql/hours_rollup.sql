-- Weekly hours by language and game with subtotals and a grand total.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
)
SELECT CAST(CASE GROUPING(language, game_id) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       language, game_id, CAST(ROUND(SUM(viewer_count) * 0.25) AS BIGINT) AS hours_watched, COUNT(DISTINCT stream_id) AS streams
FROM silver WHERE "timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
GROUP BY ROLLUP (language, game_id)
