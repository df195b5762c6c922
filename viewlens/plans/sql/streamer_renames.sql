-- Channels seen under more than one display name.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
names AS (
    SELECT user_id, user_name, MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen, COUNT(*) AS "rows"
    FROM silver WHERE user_id IS NOT NULL GROUP BY ALL
),
per_user AS (SELECT user_id, COUNT(user_name) AS n, COUNT(DISTINCT lower(user_name)) AS lowered FROM names GROUP BY ALL)
SELECT n.user_id, n.user_name, n.first_seen, n.last_seen, n."rows", p.lowered = 1 AS case_only
FROM names n JOIN per_user p USING (user_id) WHERE p.n >= 2
