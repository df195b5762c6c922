-- Channels first seen on a day that are live again on later days.
WITH silver AS (
    SELECT "timestamp", viewer_count, user_id, game_name, game_id
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
),
days AS (SELECT DISTINCT user_id, CAST(timezone('UTC', "timestamp") AS DATE) AS day FROM silver WHERE user_id IS NOT NULL),
firsts AS (SELECT user_id, MIN(day) AS cohort_day FROM days GROUP BY user_id),
cohorts AS (SELECT cohort_day, COUNT(*) AS cohort FROM firsts GROUP BY cohort_day)
SELECT cohort_day, day - cohort_day AS days_since, cohort, COUNT(*) AS active, COUNT(*) / cohort AS share
FROM days JOIN firsts USING (user_id) JOIN cohorts USING (cohort_day)
GROUP BY cohort_day, day, cohort
