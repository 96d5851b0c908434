-- uses: scenario_scores
SELECT snapshot_ts, position::INTEGER AS position, product_id, price, total, score
FROM scenario_scores JOIN (SELECT *, snapshot_ts::VARCHAR AS scenario FROM counted_prices) USING (scenario, product_id)
WHERE position <= 10
