-- uses: clean_catalog
WITH names AS (
    SELECT unnest([
        'price_min', 'single_core_benchmark', 'cores', 'ram_gb', 'gpu_benchmark', 'min_freq', 'max_freq', 'tdp_w',
        'ssd_size', 'weight_kg', 'height', 'screen_to_body'
    ]) AS feature
), measured AS (
    SELECT product_id, feature, x FROM (
        UNPIVOT (FROM clean_catalog WHERE price IS NOT NULL)
        ON price_min, single_core_benchmark, cores, ram_gb, gpu_benchmark, min_freq, max_freq, tdp_w,
            ssd_size, weight_kg, height, screen_to_body
        INTO NAME feature VALUE x
    )
), related AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, count(*) AS products,
        if(min(a.x) < max(a.x) AND min(b.x) < max(b.x), corr(a.x, b.x), NULL) AS correlation
    FROM measured AS a JOIN measured AS b USING (product_id) GROUP BY ALL
)
SELECT feature_a, feature_b, coalesce(products, 0) AS products, correlation
FROM names AS a(feature_a) JOIN names AS b(feature_b) ON feature_a < feature_b
LEFT JOIN related USING (feature_a, feature_b)
