-- uses: counted_prices
SELECT *, CASE WHEN new_price IS NULL THEN 'sold_out' WHEN old_price IS NULL THEN 'restocked'
    WHEN new_price < old_price THEN 'drop' ELSE 'rise' END AS change
FROM (
    SELECT product_id, snapshot_ts, lag(snapshot_ts) OVER timeline AS previous_ts,
        lag(price) OVER timeline AS old_price,
        price AS new_price
    FROM counted_prices WINDOW timeline AS (PARTITION BY product_id ORDER BY snapshot_ts)
)
WHERE previous_ts IS NOT NULL AND old_price IS DISTINCT FROM new_price
