-- The landed history, unchanged.
SELECT * FROM stream_snapshots
