-- uses: distinct_sightings
SELECT *, min(price) OVER earlier AS previous_low
FROM distinct_sightings WHERE price > 0
WINDOW earlier AS (PARTITION BY product_id ORDER BY seen_id ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
QUALIFY price < 0.95e0 * previous_low
