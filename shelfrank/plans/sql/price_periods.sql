-- uses: counted_prices, calendar
SELECT product_id, min(snapshot_ts) AS valid_from, last(next_ts ORDER BY snapshot_ts) AS valid_to, price,
    count(*) AS snapshots
FROM (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY product_id, price ORDER BY snapshot_ts) AS run
    FROM counted_prices JOIN calendar USING (snapshot_ts)
)
GROUP BY product_id, price, run
