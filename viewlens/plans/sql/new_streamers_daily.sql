-- Daily active and first-seen channels over the whole history.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
days AS (SELECT DISTINCT user_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM silver WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, MIN(day) AS day FROM days GROUP BY ALL)
SELECT d.day, COUNT(*) AS active, COALESCE(MAX(f.n), 0) AS new
FROM days d LEFT JOIN (SELECT day, COUNT(*) AS n FROM firsts GROUP BY ALL) f ON d.day = f.day
GROUP BY d.day
