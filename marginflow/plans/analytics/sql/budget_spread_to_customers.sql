WITH RECURSIVE cells AS (
  SELECT r.fisc_year, r.customer, m.major_brand, o.sales_grp_desc, sum(r.unit_case_qty) AS actual_uc
  FROM copa_items r
  JOIN current_materials m ON m.material = r.material
  JOIN current_outlets o ON o.customer = r.customer
  WHERE m.major_brand IS NOT NULL AND o.sales_grp_desc IS NOT NULL
  GROUP BY ALL
  HAVING actual_uc > 0
), planned AS (
  SELECT left(f.fisc_per, 4)::INTEGER AS fisc_year, f.sales_grp_desc, m.major_brand, f.mgsv_ucs
  FROM finance_feeds f
  JOIN current_materials m ON m.material = f.material
  WHERE f.feed = 'budget' AND f.sales_grp_desc IS NOT NULL AND m.major_brand IS NOT NULL
), fitting AS (
  SELECT *,
         (SELECT sum(mgsv_ucs) FROM planned p
          WHERE p.fisc_year = c.fisc_year AND p.sales_grp_desc = c.sales_grp_desc) AS group_target,
         (SELECT sum(mgsv_ucs) FROM planned p
          WHERE p.fisc_year = c.fisc_year AND p.major_brand = c.major_brand) AS brand_target,
         0 AS step, true AS by_group, actual_uc::DOUBLE AS budget_uc
  FROM cells c
  UNION ALL
  SELECT * REPLACE (
    step + 1 AS step, NOT by_group AS by_group,
    if(if(by_group, group_target, brand_target) > 0,
       budget_uc * if(by_group, group_target, brand_target)
         / sum(budget_uc) OVER (PARTITION BY fisc_year, if(by_group, sales_grp_desc, major_brand)),
       budget_uc) AS budget_uc)
  FROM fitting
  WHERE step < 20
)
SELECT fisc_year, customer, major_brand, actual_uc, budget_uc FROM fitting WHERE step = 20
