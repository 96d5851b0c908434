-- uses: counted_prices, listed_products
SELECT snapshot_ts, product_id, url, image_url, price, snapshot_ts = max(snapshot_ts) OVER () AS is_current
FROM (FROM counted_prices ANTI JOIN listed_products USING (snapshot_ts) UNION ALL BY NAME FROM listed_products)
