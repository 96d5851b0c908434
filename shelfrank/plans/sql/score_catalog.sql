-- uses: scenario_scores
SELECT product_id, total, score, position FROM scenario_scores WHERE scenario = 'price_min'
