-- For every channel, up to ten games that it has not streamed, by their similarity to those it streams.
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
),
related AS (
    SELECT game_a, game_b, shared / (x.channels + y.channels - shared) AS similarity
    FROM pairs JOIN sizes x ON x.game_id = game_a JOIN sizes y ON y.game_id = game_b
),
scores AS (
    SELECT user_id, other AS game_id, SUM(similarity) AS score
    FROM streams JOIN (SELECT game_a AS game_id, game_b AS other, similarity FROM related
                       UNION ALL SELECT game_b, game_a, similarity FROM related) USING (game_id)
    GROUP BY ALL
),
ranked AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY ROUND(score, 9) DESC, game_id) AS INTEGER) AS position
    FROM scores ANTI JOIN streams USING (user_id, game_id)
)
SELECT user_id, position, game_id, c.name AS game_name, score
FROM ranked LEFT JOIN game_catalog c USING (game_id)
WHERE position <= 10
