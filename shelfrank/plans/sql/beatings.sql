-- Every pair in which one product is no worse than another on all counts and better on one.
-- uses: trade_offs
SELECT winner.product_id AS winner_id, winner.price AS winner_price, loser.product_id
FROM trade_offs AS winner JOIN trade_offs AS loser
    ON winner.price <= loser.price AND winner.cpu_benchmark >= loser.cpu_benchmark
    AND winner.gpu_benchmark >= loser.gpu_benchmark AND winner.ram_gb >= loser.ram_gb
WHERE winner.price < loser.price OR winner.cpu_benchmark > loser.cpu_benchmark
    OR winner.gpu_benchmark > loser.gpu_benchmark OR winner.ram_gb > loser.ram_gb
