-- uses: score_catalog
WITH tested AS (
    SELECT product_id, position, price, score, unnest([
        {search: 'value', met: (cpu_benchmark::DOUBLE + coalesce(gpu_benchmark, 0)) / nullif(price, 0) >= 8},
        {search: 'travel', met: weight_kg < 1.5 OR width * depth * height > 0 AND width * depth * height < 1500000},
        {search: 'series', met: regexp_matches(model, 'UX 1[345]-') AND panel IS DISTINCT FROM 'TN'},
        {search: 'cheap_for_brand', met: ram_gb >= 8 AND brand IS NOT NULL AND price < brand_median}
    ], recursive := true)
    FROM (
        SELECT *, median(price) OVER (PARTITION BY brand) AS brand_median
        FROM score_catalog JOIN clean_catalog USING (product_id)
    )
)
SELECT search, product_id, row_number() OVER (PARTITION BY search ORDER BY tested.position) AS position, price, score
FROM tested WHERE met
