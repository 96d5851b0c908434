-- uses: beatings
SELECT own.product_id, price, winner_id AS alternative_id, winner_price AS alternative_price,
    price - winner_price AS saving
FROM trade_offs AS own LEFT JOIN beatings ON beatings.product_id = own.product_id AND winner_price < price
QUALIFY row_number() OVER (PARTITION BY own.product_id ORDER BY winner_price, winner_id) = 1
