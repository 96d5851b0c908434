SELECT file_name, product_id,
    CASE WHEN product_id IS NULL THEN 'stray' WHEN url IS NULL THEN 'orphan' WHEN size_bytes = 0 THEN 'empty' END
        AS problem,
    size_bytes
FROM (SELECT *, if(ends_with(file_name, '.jpg'), left(file_name, -4), NULL) AS product_id FROM image_files)
LEFT JOIN current_listing USING (product_id)
WHERE problem IS NOT NULL
