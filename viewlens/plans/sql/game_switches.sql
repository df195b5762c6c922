-- Category changes inside broadcasts.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
polls AS (
    SELECT stream_id, "timestamp", game_id, game_name FROM silver
    QUALIFY ROW_NUMBER() OVER (PARTITION BY stream_id, "timestamp" ORDER BY game_id ASC NULLS FIRST, game_name ASC NULLS FIRST) = 1
),
users AS (SELECT stream_id, MIN(user_id) AS user_id FROM silver GROUP BY ALL),
steps AS (
    SELECT stream_id, "timestamp", game_id, game_name,
           LAG(game_id) OVER w AS from_game_id, LAG(game_name) OVER w AS from_game_name, ROW_NUMBER() OVER w AS n
    FROM polls WINDOW w AS (PARTITION BY stream_id ORDER BY "timestamp")
)
SELECT s.stream_id, u.user_id, s."timestamp" AS switched_at, s.from_game_id, s.from_game_name,
       s.game_id AS to_game_id, s.game_name AS to_game_name
FROM steps s JOIN users u USING (stream_id)
WHERE s.n > 1 AND s.from_game_id IS DISTINCT FROM s.game_id
