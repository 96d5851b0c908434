-- uses: profile_scores, profile_matches
SELECT profile_id, row_number() OVER (PARTITION BY profile_id ORDER BY round(total, 9) DESC, product_id) AS position,
    greatest(page_start, 0) // 5 + 1 AS page_no, product_id, score, chosen_price
FROM profile_scores
JOIN profile_populations USING (profile_id, product_id)
SEMI JOIN profile_matches USING (profile_id, product_id)
QUALIFY position - greatest(page_start, 0) BETWEEN 1 AND 5
