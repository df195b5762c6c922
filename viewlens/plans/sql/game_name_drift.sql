-- Categories seen under more than one name.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
names AS (
    SELECT game_id, game_name, MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen, COUNT(*) AS "rows"
    FROM silver WHERE game_id IS NOT NULL AND game_name IS NOT NULL GROUP BY ALL
),
drifting AS (SELECT * FROM names WHERE game_id IN (SELECT game_id FROM names GROUP BY game_id HAVING COUNT(*) >= 2))
SELECT d.game_id, d.game_name, d.first_seen, d.last_seen, d."rows", c.name AS catalog_name,
       COALESCE(d.game_name = c.name, false) AS is_current
FROM drifting d LEFT JOIN game_catalog c ON d.game_id = c.game_id
