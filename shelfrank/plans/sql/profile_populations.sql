-- Every buyer with each product that their price basis scores.
-- uses: clean_catalog
SELECT *, CASE price_basis WHEN 'price' THEN price WHEN 'price_min' THEN price_min ELSE list_price END AS chosen_price
FROM buyer_profiles
JOIN clean_catalog ON price_basis = 'list_price' OR price_basis IN ('price', 'price_min') AND price IS NOT NULL
