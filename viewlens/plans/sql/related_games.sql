-- Pairs of games with channels in common, over the whole history.
WITH silver AS (
    SELECT "timestamp", viewer_count, user_id, game_name, game_id
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
streams AS (SELECT DISTINCT user_id, game_id FROM silver WHERE user_id IS NOT NULL AND game_id <> ''),
sizes AS (SELECT game_id, COUNT(*) AS channels FROM streams GROUP BY game_id),
pairs AS (
    SELECT a.game_id AS game_a, b.game_id AS game_b, COUNT(*) AS shared
    FROM streams a JOIN streams b ON a.user_id = b.user_id AND a.game_id < b.game_id
    GROUP BY ALL
)
SELECT game_a, game_b, x.channels AS channels_a, y.channels AS channels_b, shared,
       shared / (x.channels + y.channels - shared) AS similarity
FROM pairs JOIN sizes x ON x.game_id = game_a JOIN sizes y ON y.game_id = game_b
