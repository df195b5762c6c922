-- Requests whose view needs a timescale they do not carry.
SELECT request_id, requested_at, view, timescale, argument FROM dashboard_requests
WHERE view IN ('top_games', 'top_streamers', 'stream_metrics') AND NOT COALESCE(timescale IN ('Hour', 'Day', 'Week'), false)
