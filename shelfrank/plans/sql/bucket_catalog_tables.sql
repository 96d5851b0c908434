-- uses: listed_products
FROM listed_products LEFT JOIN spec_sheets USING (product_id)
