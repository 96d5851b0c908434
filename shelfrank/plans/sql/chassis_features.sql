-- uses: sheet_features
SELECT product_id, res_width, screen_in, width, depth, height, screen_size_h, screen_size_v, screen_to_body, weight_kg
FROM sheet_features WHERE has_sheet
