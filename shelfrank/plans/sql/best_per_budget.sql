-- uses: score_catalog
SELECT budget::INTEGER AS budget, row_number() OVER (PARTITION BY budget ORDER BY position)::INTEGER AS place,
    product_id, price, score
FROM score_catalog JOIN listed_products USING (product_id)
JOIN range(100, 3000, 100) AS budgets(budget) ON price > 0 AND price <= budget
QUALIFY place <= 3
