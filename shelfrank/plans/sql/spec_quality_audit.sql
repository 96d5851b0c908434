-- uses: sheet_features
SELECT product_id, cell[1] AS field, cell[2] AS raw_value
FROM (
    SELECT product_id, unnest([
        ('prix_public', prix_public, list_price IS NULL),
        ('frequence', frequence, cores IS NULL OR min_freq IS NULL OR max_freq IS NULL),
        ('pdt_max', pdt_max, tdp_w IS NULL),
        ('memoire_ram', memoire_ram, ram_gb IS NULL),
        ('resolution', resolution, res_width IS NULL),
        ('taille', taille, screen_in IS NULL),
        ('poids', poids, weight_kg IS NULL),
        ('dimensions', dimensions, width IS NULL OR depth IS NULL OR NOT heights_read),
        ('date_sortie', date_sortie, "day" IS NULL OR "month" IS NULL OR "year" IS NULL)
    ]) AS cell
    FROM sheet_features
)
WHERE cell[3] AND regexp_matches(cell[2], '[^\s\v\pZ\x85]')
