-- Top eight games of the trailing hour plus an Other slice.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
gold AS (SELECT "timestamp", game_id, game_name, SUM(viewer_count) AS v FROM silver GROUP BY ALL),
totals AS (SELECT game_id, game_name, CAST(ROUND(SUM(v) * 0.25) AS BIGINT) AS hours_watched FROM gold WHERE "timestamp" >= TIMESTAMPTZ '2024-03-10 23:00:00+00' GROUP BY ALL),
board AS (
    SELECT game_name AS name, COALESCE(hours_watched, 0) AS h,
           ROW_NUMBER() OVER (ORDER BY hours_watched DESC NULLS LAST, game_id ASC NULLS FIRST, game_name ASC NULLS FIRST) AS position
    FROM totals
),
top AS (SELECT * FROM board WHERE position <= 8),
site AS (SELECT COALESCE(CAST(ROUND(SUM(viewer_count) * 0.25) AS BIGINT), 0) AS site FROM silver WHERE "timestamp" >= TIMESTAMPTZ '2024-03-10 23:00:00+00')
SELECT CAST(position AS INTEGER) AS position, name, CAST(h AS BIGINT) AS hours_watched FROM top
UNION ALL
SELECT CAST((SELECT COUNT(*) FROM top) + 1 AS INTEGER), 'Other', CAST((SELECT site FROM site) - (SELECT COALESCE(SUM(h), 0) FROM top) AS BIGINT)
