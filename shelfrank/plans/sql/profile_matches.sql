-- uses: profile_populations
SELECT profile_id, product_id, brand, model, price
FROM profile_populations
WHERE (cpu_above IS NULL OR cpu_benchmark > cpu_above)
    AND (gpu_above IS NULL OR gpu_benchmark > gpu_above)
    AND (screen_from IS NULL OR screen_in >= screen_from)
    AND (screen_to IS NULL OR screen_in <= screen_to)
    AND (res_from IS NULL OR res_width >= res_from)
    AND (type_c_pattern IS NULL OR try(regexp_matches(type_c, type_c_pattern)))
    AND (brand_is IS NULL OR brand = brand_is)
    AND (brand_not IS NULL OR brand IS DISTINCT FROM brand_not)
    AND (model_has IS NULL OR contains(model, model_has))
    AND (url_lacks IS NULL OR NOT contains(url, url_lacks))
