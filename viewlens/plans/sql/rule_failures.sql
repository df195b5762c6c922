-- Rows violating each data-quality rule over every landed row.
WITH flags AS (
    SELECT "timestamp" IS NULL AS no_ts,
           NOT coalesce(regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
                        AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL, false) AS bad_start,
           user_id IS NULL AS no_user
    FROM stream_snapshots
)
SELECT 'valid_timestamp' AS rule, COUNT(*) FILTER (WHERE no_ts) AS failed, COUNT(*) AS "rows" FROM flags
UNION ALL SELECT 'valid_user_id', COUNT(*) FILTER (WHERE no_ts), COUNT(*) FROM flags
UNION ALL SELECT 'valid_started_at_timestamp', COUNT(*) FILTER (WHERE bad_start), COUNT(*) FROM flags
UNION ALL SELECT 'strict_user_id', COUNT(*) FILTER (WHERE no_user), COUNT(*) FROM flags
