-- uses: clean_catalog
WITH tested AS (
    SELECT [coalesce(passed, false) FOR passed IN [
        cpu_benchmark > 3000, screen_in BETWEEN 13.3e0 AND 15.6e0, res_width >= 1920, contains(type_c, 'Thunderbolt')
    ]] AS passes
    FROM clean_catalog WHERE price IS NOT NULL
)
SELECT step, feature,
    count(*) FILTER (passes[step]) AS passing,
    count(*) FILTER (list_bool_and(passes[:step])) AS remaining,
    count(*) FILTER (NOT passes[step] AND list_sum(passes::INTEGER[]) = 3) AS only_blocker
FROM (VALUES (1, 'cpu_benchmark'), (2, 'screen_in'), (3, 'res_width'), (4, 'type_c')) AS steps(step, feature)
LEFT JOIN tested ON true
GROUP BY step, feature
