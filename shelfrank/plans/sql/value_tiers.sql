-- A product's tier is the length of the longest chain of beatings that ends in it.
-- uses: beatings
WITH RECURSIVE chains AS (
    SELECT product_id, 1 AS length FROM trade_offs
    UNION
    SELECT beatings.product_id, length + 1 FROM chains JOIN beatings ON winner_id = chains.product_id WHERE length <= 5
)
FROM (SELECT product_id, max(length) AS tier FROM chains GROUP BY ALL) JOIN trade_offs USING (product_id)
WHERE tier <= 5
