SELECT sales_grp, sales_grp_desc, count(*) AS outlets
FROM current_outlets
WHERE sales_grp IS NOT NULL
GROUP BY ALL
