-- Every sighting once.
SELECT DISTINCT seen_id, product_id, snapshot_ts, if(isfinite(price), price, NULL) AS price
FROM listing_history
