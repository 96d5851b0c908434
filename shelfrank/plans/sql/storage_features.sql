-- uses: sheet_features
SELECT product_id, storage, sshd, hdd_size, hdd_speed, ssd_size, type_c FROM sheet_features WHERE has_sheet
