-- uses: listed_products
SELECT low::INTEGER AS bin_from, (low + 100)::INTEGER AS bin_to, count(price) AS products,
    (SELECT count(price) FROM listed_products) AS population
FROM range(0, 2900, 100) AS bins(low)
LEFT JOIN listed_products ON price >= low AND (price < low + 100 OR price = 2900 AND low = 2800)
GROUP BY low
