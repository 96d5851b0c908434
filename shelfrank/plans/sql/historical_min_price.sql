-- uses: listed_products, counted_prices
SELECT product_id, listed.price, min(archived.price) AS price_min, count(archived.price) AS priced_snapshots
FROM listed_products AS listed LEFT JOIN counted_prices AS archived USING (product_id)
GROUP BY product_id, listed.price
