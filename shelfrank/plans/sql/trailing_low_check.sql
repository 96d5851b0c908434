-- uses: counted_prices
SELECT *, price < low_30d AS genuine
FROM (
    SELECT product_id, now.snapshot_ts, now.price, arg_max(earlier.price, earlier.snapshot_ts) AS previous_price,
        min(earlier.price) FILTER (earlier.snapshot_ts >= now.snapshot_ts - 2592000) AS low_30d
    FROM counted_prices AS now JOIN counted_prices AS earlier USING (product_id)
    WHERE earlier.snapshot_ts < now.snapshot_ts AND now.price > 0 AND earlier.price > 0
    GROUP BY ALL
)
WHERE price < previous_price
