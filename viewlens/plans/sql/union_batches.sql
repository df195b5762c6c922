-- Landed snapshot rows plus not-yet-landed page records.
WITH parsed AS (
    SELECT fetch_id, polled_at, page_no, from_json(body, '{"data": [{"id": "VARCHAR", "user_id": "VARCHAR", "user_login": "VARCHAR", "user_name": "VARCHAR", "game_id": "VARCHAR", "game_name": "VARCHAR", "type": "VARCHAR", "title": "VARCHAR", "viewer_count": "BIGINT", "started_at": "VARCHAR", "language": "VARCHAR", "thumbnail_url": "VARCHAR", "tags": ["VARCHAR"], "is_mature": "BOOLEAN"}]}') AS b FROM response_pages
),
records AS (
    SELECT fetch_id, polled_at, page_no, unnest(range(COALESCE(len(b.data), 0))) AS i, b FROM parsed
)
SELECT stream_id, user_id, user_login, user_name, game_id, game_name, type, title, viewer_count, started_at, language,
       thumbnail_url, tags, is_mature, "timestamp", landed_at
FROM stream_snapshots
UNION ALL
SELECT b.data[i + 1].id,
       b.data[i + 1].user_id,
       b.data[i + 1].user_login,
       b.data[i + 1].user_name,
       b.data[i + 1].game_id,
       b.data[i + 1].game_name,
       b.data[i + 1].type,
       b.data[i + 1].title,
       b.data[i + 1].viewer_count,
       b.data[i + 1].started_at,
       b.data[i + 1].language,
       b.data[i + 1].thumbnail_url,
       b.data[i + 1].tags,
       b.data[i + 1].is_mature,
       polled_at, NULL::TIMESTAMPTZ
FROM records
