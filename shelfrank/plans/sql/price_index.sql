-- uses: counted_prices, calendar
WITH ratios AS (
    SELECT now.snapshot_ts, now.price / earlier.price AS ratio
    FROM counted_prices AS now JOIN calendar USING (snapshot_ts)
    JOIN counted_prices AS earlier ON earlier.product_id = now.product_id AND earlier.snapshot_ts = previous_ts
    WHERE now.price > 0 AND earlier.price > 0
)
SELECT *, 100 * product(link) OVER (ORDER BY snapshot_ts) AS price_index
FROM (
    SELECT snapshot_ts, count(ratio) AS matched, coalesce(geomean(ratio), 1) AS link
    FROM calendar LEFT JOIN ratios USING (snapshot_ts) GROUP BY snapshot_ts
)
