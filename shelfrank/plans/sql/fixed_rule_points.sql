-- uses: scenario_points
PIVOT (SELECT product_id, 'pts_' || rule AS name, points FROM scenario_points WHERE scenario = 'price_min')
ON name IN (
    'pts_hdd_speed', 'pts_sshd', 'pts_screen_in', 'pts_res_width', 'pts_material', 'pts_type_c', 'pts_brand', 'pts_url'
)
USING first(points)
