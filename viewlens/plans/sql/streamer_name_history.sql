-- Display-name runs of every channel.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
ordered AS (
    SELECT user_id, user_name, "timestamp",
           ROW_NUMBER() OVER w AS n, LAG(user_name) OVER w AS prev_name
    FROM silver WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY "timestamp", user_name ASC NULLS FIRST)
),
runs AS (SELECT user_id, user_name, "timestamp" AS valid_from FROM ordered WHERE n = 1 OR prev_name IS DISTINCT FROM user_name)
SELECT user_id, user_name, valid_from,
       LEAD(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, user_name ASC NULLS FIRST) AS valid_to,
       LEAD(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from, user_name ASC NULLS FIRST) IS NULL AS is_current
FROM runs
