-- Streamed categories missing from the catalog.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
)
SELECT game_id, list_sort(list_distinct(list(game_name))) AS names, COUNT(*) AS "rows", CAST(ROUND(SUM(viewer_count) * 0.25) AS BIGINT) AS hours_watched,
       MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen
FROM silver
WHERE game_id IS NOT NULL AND game_id <> '' AND game_id NOT IN (SELECT game_id FROM game_catalog WHERE game_id IS NOT NULL)
GROUP BY game_id
