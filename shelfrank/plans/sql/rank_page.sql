-- uses: rank_catalog
SELECT ((ranked.position - 1) // 5 + 1)::INTEGER AS page_no, ranked.position, product_id, ranked.url, ranked.score,
    total, price
FROM rank_catalog AS ranked JOIN score_catalog USING (product_id) JOIN listed_products USING (product_id)
WHERE ranked.position <= 10
