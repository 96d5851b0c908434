-- uses: counted_prices, calendar
WITH flagged AS (
    SELECT *, list(snapshot_ts) OVER (PARTITION BY product_id) AS seen_in
    FROM counted_prices JOIN calendar USING (snapshot_ts)
), leaving AS (
    SELECT next_ts AS snapshot_ts, count(*) AS leavers
    FROM flagged WHERE NOT list_contains(seen_in, next_ts) GROUP BY next_ts
)
SELECT snapshot_ts, count(*) AS listed, count(price) AS priced,
    count(*) FILTER (snapshot_ts = list_min(seen_in)) AS first_seen,
    count(*) FILTER (snapshot_ts > list_min(seen_in) AND NOT list_contains(seen_in, previous_ts)) AS returned,
    coalesce(max(leavers), 0) AS gone
FROM flagged LEFT JOIN leaving USING (snapshot_ts) GROUP BY snapshot_ts
