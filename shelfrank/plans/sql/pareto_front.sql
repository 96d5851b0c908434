-- uses: beatings
FROM trade_offs ANTI JOIN beatings USING (product_id)
