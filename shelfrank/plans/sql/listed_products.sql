-- The current listing, with null for every kind of missing price.
SELECT * REPLACE (if(isfinite(price), price, NULL) AS price) FROM current_listing
