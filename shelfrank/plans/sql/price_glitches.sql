-- uses: counted_prices
WITH judged AS (
    SELECT *, price < median_price / 4 OR price > median_price * 4 AS glitch
    FROM counted_prices JOIN (
        SELECT product_id, median(price) AS median_price FROM counted_prices GROUP BY ALL HAVING count(price) >= 5
    ) USING (product_id)
)
SELECT product_id, snapshot_ts, price, median_price,
    min(price) FILTER (NOT glitch) OVER (PARTITION BY product_id) AS clean_min
FROM judged QUALIFY glitch
