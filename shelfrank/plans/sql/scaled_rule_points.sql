-- uses: scenario_points
PIVOT (SELECT product_id, 'pts_' || rule AS name, points FROM scenario_points WHERE scenario = 'price_min')
ON name IN (
    'pts_price_min', 'pts_single_core_benchmark', 'pts_cores', 'pts_ram_gb', 'pts_gpu_benchmark', 'pts_min_freq',
    'pts_max_freq', 'pts_tdp_w', 'pts_ssd_size', 'pts_weight_kg', 'pts_height', 'pts_screen_to_body'
)
USING first(points)
