-- The snapshots in order.
SELECT snapshot_ts, row_number() OVER in_time AS snapshot_no, lag(snapshot_ts) OVER in_time AS previous_ts,
    lead(snapshot_ts) OVER in_time AS next_ts
FROM (SELECT DISTINCT snapshot_ts FROM listing_history)
WINDOW in_time AS (ORDER BY snapshot_ts)
