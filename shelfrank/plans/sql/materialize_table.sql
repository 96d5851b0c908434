-- uses: counted_prices, listed_products
SELECT unnest(['computed', 'reused', 'backup']) AS stage, product_id, url, image_url, price
FROM counted_prices WHERE snapshot_ts = (SELECT max(snapshot_ts) FROM counted_prices)
UNION ALL
SELECT 'forced', product_id, url, image_url, price FROM listed_products
