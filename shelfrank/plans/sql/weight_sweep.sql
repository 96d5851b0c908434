-- uses: rank_catalog
WITH group_sums AS (
    SELECT product_id, position, sum(points ORDER BY rule_no) AS points, CASE
        WHEN rule = 'price_min' THEN 1
        WHEN rule IN ('single_core_benchmark', 'cores', 'min_freq', 'max_freq', 'tdp_w') THEN 3
        WHEN rule = 'gpu_benchmark' THEN 9
        WHEN rule IN ('weight_kg', 'height', 'screen_to_body', 'material') THEN 27
        ELSE 81 END AS digit
    FROM rank_catalog JOIN scenario_points USING (product_id) WHERE scenario = 'price_min' GROUP BY ALL
), totals AS (
    SELECT setting, product_id, position, sum([0.5e0, 1, 2][setting // digit % 3 + 1] * points ORDER BY digit) AS total
    FROM (SELECT *, unnest(range(243)) AS setting FROM group_sums) GROUP BY ALL
)
SELECT product_id, position, min(place) AS best_position, quantile_disc(place, 0.5) AS median_position,
    max(place) AS worst_position, count_if(place = 1)::INTEGER AS wins, count_if(place <= 5)::INTEGER AS first_pages
FROM (SELECT *, row_number() OVER (PARTITION BY setting ORDER BY round(total, 9) DESC, product_id) AS place FROM totals)
GROUP BY ALL
