-- uses: scenario_points
SELECT product_id, rule, if(points > 0, 'plus', 'minus') AS side,
    row_number() OVER (PARTITION BY product_id, points > 0 ORDER BY round(abs(points), 9) DESC, rule_no)::INTEGER
        AS place,
    points
FROM scenario_points WHERE scenario = 'price_min' AND round(points, 9) <> 0
