-- Raw page records as stamped snapshot rows.
WITH parsed AS (
    SELECT fetch_id, polled_at, page_no, from_json(body, '{"data": [{"id": "VARCHAR", "user_id": "VARCHAR", "user_login": "VARCHAR", "user_name": "VARCHAR", "game_id": "VARCHAR", "game_name": "VARCHAR", "type": "VARCHAR", "title": "VARCHAR", "viewer_count": "BIGINT", "started_at": "VARCHAR", "language": "VARCHAR", "thumbnail_url": "VARCHAR", "tags": ["VARCHAR"], "is_mature": "BOOLEAN"}]}') AS b FROM response_pages
),
records AS (
    SELECT fetch_id, polled_at, page_no, unnest(range(COALESCE(len(b.data), 0))) AS i, b FROM parsed
)
SELECT b.data[i + 1].id AS stream_id,
       b.data[i + 1].user_id AS user_id,
       b.data[i + 1].user_login AS user_login,
       b.data[i + 1].user_name AS user_name,
       b.data[i + 1].game_id AS game_id,
       b.data[i + 1].game_name AS game_name,
       b.data[i + 1].type AS type,
       b.data[i + 1].title AS title,
       b.data[i + 1].viewer_count AS viewer_count,
       b.data[i + 1].started_at AS started_at,
       b.data[i + 1].language AS language,
       b.data[i + 1].thumbnail_url AS thumbnail_url,
       b.data[i + 1].tags AS tags,
       b.data[i + 1].is_mature AS is_mature,
       polled_at AS "timestamp"
FROM records
