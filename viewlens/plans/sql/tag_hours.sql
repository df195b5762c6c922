-- Hours watched and channels per tag over the trailing week; untagged rows under NULL.
WITH valid AS (
    SELECT *
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
tagged AS (
    SELECT unnest(CASE WHEN len(list_distinct(tags)) > 0 THEN list_distinct(tags) ELSE [NULL::VARCHAR] END) AS tag,
           viewer_count, user_id
    FROM valid WHERE "timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00'
)
SELECT tag, CAST(ROUND(SUM(viewer_count) * 0.25) AS BIGINT) AS hours_watched, COUNT(DISTINCT user_id) AS streamers FROM tagged GROUP BY ALL
