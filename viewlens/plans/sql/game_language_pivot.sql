-- Weekly hours per game, one column per major language.
WITH silver AS (
    SELECT stream_id, "timestamp", viewer_count, user_name, user_id, game_name, game_id, language,
           try_cast(started_at AS TIMESTAMPTZ) AS started_at
    FROM stream_snapshots
    WHERE "timestamp" IS NOT NULL
      AND CAST(timezone('UTC', "timestamp") AS DATE) >= DATE '2024-03-04'
      AND regexp_full_match(started_at, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})')
      AND try_cast(started_at AS TIMESTAMPTZ) IS NOT NULL
)
SELECT game_id, game_name,
       CAST(ROUND(SUM(viewer_count) FILTER (WHERE language = 'en') * 0.25) AS BIGINT) AS hours_en,
       CAST(ROUND(SUM(viewer_count) FILTER (WHERE language = 'es') * 0.25) AS BIGINT) AS hours_es,
       CAST(ROUND(SUM(viewer_count) FILTER (WHERE language = 'de') * 0.25) AS BIGINT) AS hours_de,
       CAST(ROUND(SUM(viewer_count) FILTER (WHERE language = 'ja') * 0.25) AS BIGINT) AS hours_ja,
       CAST(ROUND(SUM(viewer_count) FILTER (WHERE language = 'ko') * 0.25) AS BIGINT) AS hours_ko,
       CAST(ROUND(SUM(viewer_count) FILTER (WHERE language = 'pt') * 0.25) AS BIGINT) AS hours_pt,
       CAST(ROUND(SUM(viewer_count) FILTER (WHERE language = 'fr') * 0.25) AS BIGINT) AS hours_fr,
       CAST(ROUND(SUM(viewer_count) FILTER (WHERE language = 'ru') * 0.25) AS BIGINT) AS hours_ru,
       CAST(ROUND(SUM(viewer_count) FILTER (WHERE language IS NULL OR language NOT IN ('en','es','de','ja','ko','pt','fr','ru')) * 0.25) AS BIGINT) AS hours_other
FROM silver WHERE "timestamp" >= TIMESTAMPTZ '2024-03-04 00:00:00+00' GROUP BY ALL
