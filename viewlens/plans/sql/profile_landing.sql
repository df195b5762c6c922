-- Per day of arrival and column: NULLs, blanks, distinct values, and values that no earlier day had.
WITH landed AS (SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS day FROM stream_snapshots),
entries AS (
    SELECT day, 'stream_id' AS column_name, "stream_id"::VARCHAR AS value, "stream_id"::VARCHAR = '' AS blank FROM landed
    UNION ALL SELECT day, 'user_id' AS column_name, "user_id"::VARCHAR AS value, "user_id"::VARCHAR = '' AS blank FROM landed
    UNION ALL SELECT day, 'user_login' AS column_name, "user_login"::VARCHAR AS value, "user_login"::VARCHAR = '' AS blank FROM landed
    UNION ALL SELECT day, 'user_name' AS column_name, "user_name"::VARCHAR AS value, "user_name"::VARCHAR = '' AS blank FROM landed
    UNION ALL SELECT day, 'game_id' AS column_name, "game_id"::VARCHAR AS value, "game_id"::VARCHAR = '' AS blank FROM landed
    UNION ALL SELECT day, 'game_name' AS column_name, "game_name"::VARCHAR AS value, "game_name"::VARCHAR = '' AS blank FROM landed
    UNION ALL SELECT day, 'type' AS column_name, "type"::VARCHAR AS value, "type"::VARCHAR = '' AS blank FROM landed
    UNION ALL SELECT day, 'title' AS column_name, "title"::VARCHAR AS value, "title"::VARCHAR = '' AS blank FROM landed
    UNION ALL SELECT day, 'viewer_count' AS column_name, "viewer_count"::VARCHAR AS value, "viewer_count"::VARCHAR = '' AS blank FROM landed
    UNION ALL SELECT day, 'started_at' AS column_name, "started_at"::VARCHAR AS value, "started_at"::VARCHAR = '' AS blank FROM landed
    UNION ALL SELECT day, 'language' AS column_name, "language"::VARCHAR AS value, "language"::VARCHAR = '' AS blank FROM landed
    UNION ALL SELECT day, 'thumbnail_url' AS column_name, "thumbnail_url"::VARCHAR AS value, "thumbnail_url"::VARCHAR = '' AS blank FROM landed
    UNION ALL SELECT day, 'tags' AS column_name, to_json(tags)::VARCHAR AS value, len(tags) = 0 AS blank FROM landed
    UNION ALL SELECT day, 'is_mature' AS column_name, "is_mature"::VARCHAR AS value, "is_mature"::VARCHAR = '' AS blank FROM landed
    UNION ALL SELECT day, 'timestamp' AS column_name, "timestamp"::VARCHAR AS value, "timestamp"::VARCHAR = '' AS blank FROM landed
    UNION ALL SELECT day, 'landed_at' AS column_name, "landed_at"::VARCHAR AS value, "landed_at"::VARCHAR = '' AS blank FROM landed
),
firsts AS (SELECT column_name, value, MIN(day) AS first_day FROM entries GROUP BY ALL)
SELECT day, column_name, COUNT(*) AS rows, COUNT(*) FILTER (value IS NULL) AS nulls, COUNT(*) FILTER (blank) AS blanks,
       COUNT(DISTINCT value) AS distinct_values, COUNT(DISTINCT value) FILTER (day = first_day) AS new_values
FROM entries LEFT JOIN firsts USING (column_name, value)
GROUP BY day, column_name
