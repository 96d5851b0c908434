WITH fetches AS (
    SELECT 'listing' AS source, fetch_id, url, fetched_at, html IS NULL AS failed FROM listing_pages
    UNION SELECT 'detail', fetch_id, url, fetched_at, html IS NULL FROM detail_pages
    UNION SELECT 'chip', fetch_id, url, fetched_at, html IS NULL FROM chip_pages
), judged AS (
    SELECT *, failed AND EXISTS (
        FROM fetches AS later
        WHERE later.source = fetches.source AND later.url = fetches.url AND NOT later.failed
            AND later.fetched_at > fetches.fetched_at AND later.fetched_at <= fetches.fetched_at + INTERVAL 1 HOUR
    ) AS made_good
    FROM fetches
)
SELECT source, date_trunc('hour', fetched_at) AS hour_start, count(*) AS attempts, count(*) FILTER (failed) AS failures,
    count(DISTINCT url) AS urls, count(*) FILTER (made_good) AS recovered, avg(failed::INTEGER) AS failure_rate
FROM judged GROUP BY ALL
