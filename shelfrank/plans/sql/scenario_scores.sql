-- Totals, scores and positions within each price basis and each archived snapshot.
-- uses: scenario_points
SELECT *,
    (total - min(total) OVER population) / nullif(max(total) OVER population - min(total) OVER population, 0) AS score,
    row_number() OVER (population ORDER BY round(total, 9) DESC, product_id) AS position
FROM (SELECT scenario, product_id, sum(points ORDER BY rule_no) + 0e0 AS total FROM scenario_points GROUP BY ALL)
WINDOW population AS (PARTITION BY scenario)
