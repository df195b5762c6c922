-- Landed observations listed more than once.
SELECT "timestamp", stream_id, COUNT(*) AS copies, COUNT(DISTINCT landed_at) AS landings,
       COUNT(DISTINCT (user_id, user_login, user_name, game_id, game_name, type, title, viewer_count, started_at,
                       language, thumbnail_url, tags, is_mature)) = 1 AS identical
FROM stream_snapshots GROUP BY "timestamp", stream_id HAVING COUNT(*) > 1
