WITH widths AS (SELECT coalesce(len(json -> '$.resource.columns_name[*]'), 0) AS width FROM stored)
SELECT i, count(*) FILTER (width = i) AS n_with_width, count(*) FILTER (width > i) AS n_wider
FROM range(10000) AS t(i) LEFT JOIN widths ON width >= i
GROUP BY i
