-- The products that are compared on price and power, with 0 for unknown power.
-- uses: listed_products, sheet_features
SELECT product_id, price, coalesce(cpu_benchmark, 0) AS cpu_benchmark, coalesce(gpu_benchmark, 0) AS gpu_benchmark,
    coalesce(ram_gb, 0) AS ram_gb
FROM listed_products JOIN sheet_features USING (product_id)
WHERE price > 0 AND has_sheet
