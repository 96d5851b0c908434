-- uses: score_catalog, score_drivers
WITH growing AS (
    SELECT product_id, side, place,
        string_agg(left(rule, 5) || ': ' || if(points < 0, '-', '') || printf('%.2f', round(abs(points), 2)), ' / ')
            OVER (PARTITION BY product_id, side ORDER BY place) AS line
    FROM score_drivers
), lines AS (
    SELECT product_id, side,
        coalesce(arg_min(line, place) FILTER (length(line) > 100), arg_max(line, place) || ' / ') AS line
    FROM growing GROUP BY ALL
)
SELECT product_id, 'total: ' || if(total < 0, '-', '') || printf('%.2f', round(abs(total), 2)) AS total_line,
    coalesce(max(line) FILTER (side = 'plus'), '') AS plus_line,
    coalesce(max(line) FILTER (side = 'minus'), '') AS minus_line
FROM score_catalog LEFT JOIN lines USING (product_id)
GROUP BY product_id, total
