-- uses: counted_prices, listed_products
SELECT now.product_id, days_back, now.price, earlier.snapshot_ts AS then_ts, earlier.price AS then_price,
    now.price - earlier.price AS difference
FROM (SELECT *, unnest([7, 30, 90]) AS days_back FROM listed_products) AS now
LEFT JOIN counted_prices AS earlier
    ON earlier.product_id = now.product_id AND earlier.snapshot_ts <= now.snapshot_ts - days_back * 86400
QUALIFY row_number() OVER (PARTITION BY now.product_id, days_back ORDER BY earlier.snapshot_ts DESC) = 1
