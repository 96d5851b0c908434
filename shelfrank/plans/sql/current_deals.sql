-- uses: counted_prices, listed_products
SELECT product_id, price, usual_price, lowest_price, 1 - price / usual_price AS discount,
    price < lowest_price AS record_low
FROM listed_products JOIN (
    SELECT product_id, median(price) AS usual_price, min(price) AS lowest_price
    FROM counted_prices WHERE price > 0 GROUP BY ALL
) USING (product_id)
WHERE price > 0 AND round(discount, 9) >= 0.1e0
