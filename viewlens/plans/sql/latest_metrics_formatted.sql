-- The newest-snapshot cards as text with thousands separators.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
latest AS (
    SELECT SUM(viewer_count) AS v, COUNT(stream_id) AS s, COUNT(DISTINCT game_id) AS g
    FROM silver WHERE "timestamp" = (SELECT MAX("timestamp") FROM silver)
)
SELECT CASE WHEN v IS NULL THEN NULL ELSE format('{:,}', CAST(v AS BIGINT)) END AS total_viewers,
       format('{:,}', s) AS total_streams, format('{:,}', g) AS unique_games
FROM latest
