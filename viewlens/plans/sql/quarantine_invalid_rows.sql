-- Rows the silver rules drop, with their reasons.
WITH flagged AS (
    SELECT *, "timestamp" IS NULL AS no_ts,
           NOT COALESCE(regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
                        AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL, false) AS bad_start
    FROM stream_snapshots
)
SELECT * EXCLUDE (no_ts, bad_start),
       list_filter([CASE WHEN no_ts THEN 'valid_timestamp' END, CASE WHEN no_ts THEN 'valid_user_id' END,
                    CASE WHEN bad_start THEN 'valid_started_at_timestamp' END], lambda x: x IS NOT NULL) AS reasons
FROM flagged WHERE no_ts OR bad_start
