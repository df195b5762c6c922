-- The weekly game ranking with catalog metadata.
WITH ranked AS (
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
gold AS (
    SELECT "timestamp", game_id, game_name, COUNT(user_id) AS total_streamers, SUM(viewer_count) AS total_viewer_count
    FROM silver GROUP BY ALL
),
totals AS (
    SELECT game_id, game_name,
           CAST(ROUND(SUM(total_viewer_count) * 0.25) AS BIGINT) AS hours_watched,
           CAST(MAX(total_viewer_count) AS BIGINT) AS max_viewer_count,
           CAST(MAX(total_streamers) AS BIGINT) AS max_streamers_count
    FROM gold
    WHERE "timestamp" >= TIMESTAMPTZ '2024-03-11 00:00:00+00' - INTERVAL 168 HOUR
    GROUP BY ALL
)
SELECT game_id, game_name, hours_watched, max_viewer_count, max_streamers_count,
       CAST(DENSE_RANK() OVER (ORDER BY hours_watched DESC NULLS LAST) AS INTEGER) AS rank_by_hours_watched,
       CAST(DENSE_RANK() OVER (ORDER BY max_viewer_count DESC NULLS LAST) AS INTEGER) AS rank_by_max_viewer
FROM totals
)
SELECT r.*, c.name AS catalog_name, c.box_art_url, c.igdb_id, c.genres, c.first_release
FROM ranked r LEFT JOIN game_catalog c ON r.game_id = c.game_id
