-- uses: listed_products, sheet_features
SELECT ['brand_year', 'brand', 'year', 'all'][grouping(brand_key, "year") + 1] AS level, brand_key AS brand, "year",
    count(*) AS products, count(price) AS priced, min(price) AS min_price, avg(price) AS mean_price,
    median(price) AS median_price
FROM listed_products JOIN sheet_features USING (product_id)
GROUP BY CUBE (brand_key, "year") HAVING count(*) > 0
