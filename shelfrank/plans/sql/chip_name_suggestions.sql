WITH spellings AS (
    SELECT *, trim(regexp_replace(lower(chip_name), '[\s\v\pZ\x85]+', ' ', 'g')) AS plain
    FROM (
        SELECT 'cpu' AS kind, processeur AS chip_name, NULL::BIGINT AS score FROM spec_sheets
        UNION ALL SELECT 'gpu', puce_graphique_dediee, NULL FROM spec_sheets
        UNION ALL SELECT 'cpu', cpu_name, cpu_benchmark FROM cpu_scores
        UNION ALL SELECT 'gpu', gpu_name, gpu_benchmark FROM gpu_scores
    )
), known AS (
    FROM spellings WHERE score IS NOT NULL
), missed AS (
    SELECT kind, chip_name, plain, count(*) AS products
    FROM spellings ANTI JOIN known USING (kind, chip_name) WHERE plain <> '' GROUP BY ALL
), pairs AS (
    -- levenshtein() counts bytes, so each letter beyond ASCII gets an upper-case stand-in of one byte.
    SELECT kind, missed.chip_name, known.chip_name AS suggested_name, score AS suggested_score,
        missed.plain AS written, known.plain AS meant,
        regexp_replace(written || meant, '[[:ascii:]]', '', 'g') AS wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS narrow
    FROM missed JOIN known USING (kind) WHERE score > 0
), distances AS (
    SELECT *, levenshtein(translate(written, wide, narrow), translate(meant, wide, narrow))::INTEGER AS distance
    FROM pairs
)
SELECT kind, chip_name, products, suggested_name, suggested_score, distance
FROM missed LEFT JOIN (FROM distances WHERE distance <= 2) USING (kind, chip_name)
QUALIFY row_number() OVER (PARTITION BY kind, chip_name ORDER BY distance, suggested_name) = 1
