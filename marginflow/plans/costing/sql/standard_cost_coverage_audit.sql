WITH sold AS (
  SELECT fisc_per, material, count(*) AS row_count, sum(coalesce(physical_case_qty, 0)) AS physical_case_qty
  FROM copa_items
  WHERE material IS NOT NULL
  GROUP BY ALL
), counted AS (
  SELECT *, (SELECT count(*)
             FROM standard_cogs s
             JOIN fiscal_periods p USING (fisc_year)
             WHERE p.fisc_per = sold.fisc_per AND s.material = sold.material
               AND p.period_end BETWEEN s.start_at AND coalesce(s.end_at, p.period_end)) AS valid_versions
  FROM sold
)
SELECT fisc_per, material, if(valid_versions = 0, 'missing', 'overlap') AS problem, valid_versions,
       row_count, physical_case_qty
FROM counted
WHERE valid_versions <> 1
