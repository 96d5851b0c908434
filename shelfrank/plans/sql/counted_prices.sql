-- The last sighting of each product in each snapshot.
SELECT * REPLACE (if(isfinite(price), price, NULL) AS price)
FROM listing_history
QUALIFY row_number() OVER (PARTITION BY product_id, snapshot_ts ORDER BY seen_id DESC) = 1
