-- uses: clean_catalog
SELECT *,
    sign(z) * sqrt(abs(z)) AS eased_sqrt,
    sign(z) * ln(1 + abs(z)) AS eased_log,
    if(z < 0, 1 - exp(least(-z, 700)), eased_sqrt) AS eased_sqrt_asym,
    if(z < 0, 1 - exp(least(-z, 700)), eased_log) AS eased_log_asym
FROM (
    SELECT product_id, gpu_benchmark,
        (gpu_benchmark - avg(gpu_benchmark) OVER ()) / nullif(stddev_samp(gpu_benchmark) OVER (), 0) AS z
    FROM clean_catalog WHERE price IS NOT NULL
)
