-- uses: score_catalog
SELECT row_number() OVER (ORDER BY score_catalog.position) AS position, product_id, url, score, brand, model, cpu_label,
    gpu_label, ram_gb, ssd_size, screen_in, res_width, price_min
FROM score_catalog JOIN clean_catalog USING (product_id)
WHERE cpu_benchmark > 3000 AND screen_in BETWEEN 13.3e0 AND 15.6e0 AND res_width >= 1920
    AND contains(type_c, 'Thunderbolt')
