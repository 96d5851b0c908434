-- uses: score_catalog
SELECT rule, arg_min(product_id, moved_to) AS winner_id,
    count_if(position <= 10 AND moved_to <= 10)::INTEGER AS top10_kept,
    avg(abs(position - moved_to)) AS mean_shift
FROM (
    SELECT *, row_number() OVER (PARTITION BY rule ORDER BY round(total - points, 9) DESC, product_id) AS moved_to
    FROM score_catalog JOIN scenario_points USING (product_id) WHERE scenario = 'price_min'
)
GROUP BY rule
