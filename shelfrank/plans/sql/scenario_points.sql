-- The default rules' points, one row per rule, for every price basis and every archived snapshot.
-- uses: clean_catalog, counted_prices
WITH populations AS (
    SELECT 'price_min' AS scenario, product_id, price_min AS chosen_price FROM clean_catalog WHERE price IS NOT NULL
    UNION ALL SELECT 'price', product_id, price FROM clean_catalog WHERE price IS NOT NULL
    UNION ALL SELECT 'list_price', product_id, list_price FROM clean_catalog
    UNION ALL SELECT snapshot_ts::VARCHAR, product_id, price FROM counted_prices WHERE price IS NOT NULL
), products AS (
    FROM populations JOIN sheet_features USING (product_id)
), scaled AS (
    SELECT scenario, product_id, unnest([
        {rule_no: 1, rule: 'price_min', weight: -3e0, x: chosen_price},
        {rule_no: 2, rule: 'single_core_benchmark', weight: 0.5, x: single_core_benchmark},
        {rule_no: 3, rule: 'cores', weight: 0.5, x: cores},
        {rule_no: 4, rule: 'ram_gb', weight: 0.2, x: ram_gb},
        {rule_no: 5, rule: 'gpu_benchmark', weight: 1.5, x: gpu_benchmark},
        {rule_no: 6, rule: 'min_freq', weight: 0.2, x: min_freq},
        {rule_no: 7, rule: 'max_freq', weight: 0.2, x: max_freq},
        {rule_no: 8, rule: 'tdp_w', weight: -0.15, x: tdp_w},
        {rule_no: 11, rule: 'ssd_size', weight: 0.1, x: ssd_size},
        {rule_no: 12, rule: 'weight_kg', weight: -0.5, x: weight_kg},
        {rule_no: 13, rule: 'height', weight: -0.5, x: height},
        {rule_no: 15, rule: 'screen_to_body', weight: 0.2, x: screen_to_body}
    ], recursive := true)
    FROM products
), spreads AS (
    SELECT scenario, rule, avg(x) AS mean, if(min(x) < max(x), stddev_samp(x), NULL) AS deviation
    FROM scaled GROUP BY ALL
)
SELECT scenario, product_id, rule_no, rule, coalesce(weight * CASE rule
        WHEN 'gpu_benchmark' THEN if(z < 0, 1 - exp(least(-z, 700)), ln(1 + abs(z)))
        WHEN 'ssd_size' THEN (z > 0)::INTEGER + sign(z) * sqrt(abs(z))
        ELSE z END, 0) AS points
FROM (SELECT *, (x - mean) / deviation AS z FROM scaled JOIN spreads USING (scenario, rule))
UNION ALL
SELECT scenario, product_id, unnest([
    {rule_no: 9, rule: 'hdd_speed', points: if(hdd_speed = 7200, 0.1e0, 0)},
    {rule_no: 10, rule: 'sshd', points: if(sshd, 0.1, 0)},
    {rule_no: 14, rule: 'screen_in', points:
        CASE WHEN screen_in < 13.3e0 THEN -5 WHEN screen_in < 14 THEN -2 WHEN screen_in > 15.6e0 THEN -3 ELSE 0 END},
    {rule_no: 16, rule: 'res_width',
        points: CASE WHEN res_width < 1920 THEN -2 WHEN res_width > 1920 THEN 0.3 ELSE 0 END},
    {rule_no: 17, rule: 'material', points:
        if(regexp_matches(material, 'Aluminium|Métal'), 0.4, 0) - if(contains(material, 'Plastique'), 0.4, 0)},
    {rule_no: 18, rule: 'type_c', points: if(contains(type_c, 'Gen 1'), 0.1, 0) + if(contains(type_c, 'Gen 2'), 0.2, 0)
        + if(contains(type_c, 'Thunderbolt'), 0.6, 0) + if(contains(type_c, 'Charging'), 0.2, 0)},
    {rule_no: 19, rule: 'brand', points: if(brand = 'Dell', 1, 0)},
    {rule_no: 20, rule: 'url', points: 0}
], recursive := true)
FROM products
