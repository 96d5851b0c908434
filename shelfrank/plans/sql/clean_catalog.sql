-- uses: historical_min_price, sheet_features
SELECT product_id, url, image_url, listed.price, price_min, list_price, brand, model, resolution, panel, anti_glare,
    material, "day", "month", "year", cpu_label, gpu_label, cpu_benchmark, gpu_benchmark, cores, min_freq, max_freq,
    single_core_benchmark, tdp_w, ram_gb, storage, sshd, hdd_size, hdd_speed, ssd_size, type_c, res_width, screen_in,
    width, depth, height, screen_size_h, screen_size_v, screen_to_body, weight_kg
FROM listed_products AS listed JOIN historical_min_price USING (product_id) JOIN sheet_features USING (product_id)
