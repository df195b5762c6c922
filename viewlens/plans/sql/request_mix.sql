-- Dashboard load per hour, view and timescale.
SELECT date_trunc('hour', timezone('UTC', requested_at)) AS hour, view, timescale, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE view IN ('top_games', 'top_streamers', 'stream_metrics')
                        AND NOT COALESCE(timescale IN ('Hour', 'Day', 'Week'), false)) AS invalid,
       COUNT(DISTINCT session_id) AS sessions
FROM dashboard_requests GROUP BY ALL
