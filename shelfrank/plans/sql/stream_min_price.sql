-- uses: distinct_sightings
SELECT product_id, count(*) AS sightings, min(price) AS lowest_seen, max(price) AS highest_seen,
    max(snapshot_ts) AS last_snapshot_ts, last(price ORDER BY snapshot_ts, seen_id) AS last_price
FROM distinct_sightings GROUP BY product_id
