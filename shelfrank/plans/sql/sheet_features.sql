-- The raw and the typed specs of every product that occurs anywhere, with or without a sheet.
WITH products AS (
    SELECT product_id FROM spec_sheets
    UNION SELECT product_id FROM current_listing
    UNION SELECT product_id FROM listing_history
), pieces AS (
    SELECT *,
        product_id IN (SELECT product_id FROM spec_sheets) AS has_sheet,
        [regexp_extract_all(t, '[^\s\v\pZ\x85]+') FOR t IN [frequence, pdt_max, memoire_ram, resolution]] AS tokens,
        string_split(dimensions, 'x') AS body,
        string_split(replace(body[3], ' mm', ''), '-') AS heights,
        [regexp_replace(t, '^[\s\v\pZ\x85]+|[\s\v\pZ\x85]+$', '', 'g') FOR t IN [
            marque,
            replace(replace(replace(puce_graphique_dediee, 'Nvidia', ''), 'GeForce', ''), 'GTX', ''),
            string_split(date_sortie, '/')[1], string_split(date_sortie, '/')[2], string_split(date_sortie, '/')[3],
            replace(replace(trim(prix_public, '€'), ' ', ''), ',', '.'),
            tokens[1][1], tokens[1][3], tokens[1][5], tokens[2][1], tokens[3][1], tokens[4][1],
            string_split(taille, '" ')[1], body[1], body[2], replace(replace(poids, 'kg', ''), 'g', '')
        ] || coalesce(heights, [])] AS texts
    FROM products LEFT JOIN spec_sheets USING (product_id)
), numbers AS (
    SELECT *,
        [try_cast(regexp_extract(t, '^[+-]?\d+$') AS INTEGER) FOR t IN texts[3:5]] AS date_parts,
        [if(isfinite(x), x, NULL) FOR x IN [
            try_cast(regexp_extract(t, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE) FOR t IN texts[6:]
        ]] AS n,
        regexp_extract(stockage, '(\d+) GoHDD\d\.\d"(\d+) tr/min', ['size', 'speed']) AS hdd
    FROM pieces
)
SELECT numbers.* EXCLUDE (tokens, body, heights, texts, date_parts, n, hdd),
    marque AS brand, nullif(lower(texts[1]), '') AS brand_key, reference AS model, type_de_dalle AS panel,
    anti_reflets AS anti_glare, coalesce(composition, '') AS material,
    date_parts[1] AS "day", date_parts[2] AS "month", date_parts[3] AS "year",
    replace(processeur, 'Intel Core', '') AS cpu_label, texts[2] AS gpu_label, cpu_benchmark, gpu_benchmark,
    n[1] AS list_price, n[2] AS cores, n[3] AS min_freq, n[4] AS max_freq, n[5] AS tdp_w, n[6] AS ram_gb,
    cpu_benchmark / nullif(cores, 0) AS single_core_benchmark,
    coalesce(stockage, '') AS storage, contains(storage, 'cache SSD') AS sshd,
    coalesce(try_cast(hdd.size AS INTEGER), 0) AS hdd_size, coalesce(try_cast(hdd.speed AS INTEGER), 0) AS hdd_speed,
    coalesce(try_cast(regexp_extract(stockage, '(\d+) GoSSD', 1) AS INTEGER), 0) AS ssd_size,
    if(contains(usb, 'Type-C'), string_split(usb, 'Type-C')[-1], '') AS type_c,
    n[7] AS res_width, n[8] AS screen_in, n[9] AS width, n[10] AS depth,
    coalesce(list_max(n[12:]), 0) AS height, coalesce(list_count(n[12:]) = len(heights), false) AS heights_read,
    screen_in * 25.4e0 * 16 / sqrt(337) AS screen_size_h, screen_size_h * 9 / 16 AS screen_size_v,
    screen_size_h * screen_size_v / nullif(width * depth, 0) AS screen_to_body,
    if(n[11] >= 100, n[11] / 1000, n[11]) AS weight_kg
FROM numbers
LEFT JOIN cpu_scores ON cpu_name = processeur
LEFT JOIN gpu_scores ON gpu_name = puce_graphique_dediee
