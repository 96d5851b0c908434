-- uses: scenario_scores
PIVOT (SELECT product_id, 'score_' || scenario AS name, score FROM scenario_scores WHERE contains(scenario, 'price'))
ON name IN ('score_price', 'score_price_min', 'score_list_price')
USING first(score)
