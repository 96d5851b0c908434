WITH paused AS (
    SELECT *, coalesce(fetched_at > lag(fetched_at) OVER in_time + INTERVAL 30 MINUTE, false) AS after_pause
    FROM (SELECT DISTINCT fetch_id, url, fetched_at, html IS NULL AS failed FROM detail_pages)
    WINDOW in_time AS (PARTITION BY url ORDER BY fetched_at, fetch_id)
)
SELECT url, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS attempts,
    count(*) FILTER (failed) AS failures, NOT last(failed ORDER BY fetched_at, fetch_id) AS recovered
FROM (SELECT *, sum(after_pause::INTEGER) OVER (PARTITION BY url ORDER BY fetched_at, fetch_id) AS session FROM paused)
GROUP BY url, session HAVING failures > 0
