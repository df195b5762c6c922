-- One current row per broadcast of silver.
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
    SELECT * FROM silver
    QUALIFY ROW_NUMBER() OVER (PARTITION BY stream_id ORDER BY "timestamp" DESC, viewer_count DESC NULLS LAST,
                               game_id ASC NULLS LAST, user_name ASC NULLS LAST,
                               user_id ASC NULLS LAST, game_name ASC NULLS LAST) = 1
),
agg AS (
    SELECT stream_id, MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen, COUNT(*) AS observations,
           MIN(started_at) AS started_at
    FROM silver GROUP BY ALL
)
SELECT a.stream_id, a.first_seen, a.last_seen, a.observations, l.user_id, l.user_name, l.game_id, l.game_name,
       l.viewer_count, a.started_at
FROM agg a JOIN latest l USING (stream_id)
