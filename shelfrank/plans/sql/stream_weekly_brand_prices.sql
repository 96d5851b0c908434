-- uses: distinct_sightings, sheet_features
SELECT date_trunc('week', make_timestamp(snapshot_ts * 1000000))::DATE AS week_start, coalesce(brand_key, '') AS brand,
    count(*) AS sightings, count(price) AS priced, min(price) AS min_price, max(price) AS max_price,
    avg(price) AS mean_price
FROM distinct_sightings JOIN sheet_features USING (product_id) GROUP BY ALL
