-- uses: counted_prices
SELECT product_id, count(*) AS snapshots, min(price) AS price_min,
    first(snapshot_ts ORDER BY price, snapshot_ts) FILTER (price IS NOT NULL) AS price_min_ts,
    max(snapshot_ts) AS last_snapshot_ts
FROM counted_prices GROUP BY product_id
