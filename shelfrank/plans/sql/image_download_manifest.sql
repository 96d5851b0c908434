SELECT product_id, image_url, product_id || '.jpg' AS file_name
FROM current_listing
WHERE image_url <> '' AND product_id || '.jpg' NOT IN (SELECT file_name FROM image_files)
