-- uses: counted_prices, sheet_features
SELECT coalesce(brand_key, '') AS brand, (age // 91)::INTEGER AS age_quarter, count(*) AS observations,
    count(DISTINCT product_id) AS products, median(price / list_price) AS median_ratio
FROM (
    SELECT product_id, brand_key, price, list_price,
        make_timestamp(snapshot_ts * 1000000)::DATE
            - try_strptime(regexp_extract(date_sortie, '^\d\d?/\d\d?/\d{4}$'), '%d/%m/%Y')::DATE AS age
    FROM counted_prices JOIN sheet_features USING (product_id) WHERE "year" > 0
)
WHERE price > 0 AND list_price > 0 AND age >= 0
GROUP BY ALL
