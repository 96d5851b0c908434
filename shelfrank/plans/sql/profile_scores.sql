-- uses: profile_populations
WITH texts AS (
    UNPIVOT (
        SELECT profile_id, product_id AS product, product_id, url, image_url, brand, model, resolution, panel,
            anti_glare,
            material, cpu_label, gpu_label, storage, type_c
        FROM profile_populations
    ) ON COLUMNS(* EXCLUDE (profile_id, product)) INTO NAME feature VALUE x
), numbers AS (
    UNPIVOT (
        SELECT profile_id, product_id AS product, COLUMNS([
            'chosen_price', 'price', 'price_min', 'list_price', 'day', 'month', 'year', 'cpu_benchmark',
            'gpu_benchmark',
            'cores', 'min_freq', 'max_freq', 'single_core_benchmark', 'tdp_w', 'ram_gb', 'sshd', 'hdd_size',
            'hdd_speed',
            'ssd_size', 'res_width', 'screen_in', 'width', 'depth', 'height', 'screen_size_h', 'screen_size_v',
            'screen_to_body', 'weight_kg'
        ])::DOUBLE
        FROM profile_populations
    ) ON COLUMNS(* EXCLUDE (profile_id, product)) INTO NAME feature VALUE raw
), spreads AS (
    SELECT profile_id, feature, avg(raw) AS mean, if(min(raw) < max(raw), stddev_samp(raw), NULL) AS deviation
    FROM numbers GROUP BY ALL
), points AS (
    SELECT profile_id, product, rule_id, weight * CASE
        WHEN kind = 'linear' THEN x
        WHEN kind IN ('sqrt_asym', 'log_asym') AND x < 0 THEN 1 - exp(least(-x, 700))
        WHEN kind IN ('sqrt', 'sqrt_asym') THEN sign(x) * sqrt(abs(x))
        WHEN kind IN ('log', 'log_asym') THEN sign(x) * ln(1 + abs(x))
        WHEN kind = 'above' THEN (x > threshold)::INTEGER
        WHEN kind = 'below' THEN (x < threshold)::INTEGER
        WHEN kind = 'equal' THEN (x = threshold)::INTEGER END AS points
    FROM (
        SELECT *, if(scaled, (raw - mean) / deviation, raw) AS x
        FROM numbers JOIN spreads USING (profile_id, feature) JOIN scoring_rules USING (profile_id, feature)
    )
    UNION ALL
    SELECT profile_id, product, rule_id, weight
    FROM texts JOIN scoring_rules USING (profile_id, feature)
    WHERE kind = 'contains' AND list_bool_or([contains(x, term) FOR term IN terms])
        OR kind = 'one_of' AND list_contains(terms, x)
    UNION ALL
    SELECT profile_id, product_id, NULL, 0 FROM profile_populations
)
SELECT *, (total - min(total) OVER buyer) / nullif(max(total) OVER buyer - min(total) OVER buyer, 0) AS score
FROM (SELECT profile_id, product AS product_id, sum(points ORDER BY rule_id) AS total FROM points GROUP BY ALL)
WINDOW buyer AS (PARTITION BY profile_id)
