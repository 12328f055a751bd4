WITH planned AS (
  SELECT fisc_per, sales_grp, sum(marketing_vol_uc)::DOUBLE AS volume FROM budget_volume_mix GROUP BY ALL
), actual AS (
  SELECT fisc_per, sales_grp, sum(marketing_vol_uc) AS volume FROM vol_mix_sales_hierarchy GROUP BY ALL
), pairs AS (
  SELECT coalesce(p.fisc_per, a.fisc_per) AS fisc_per, coalesce(p.sales_grp, a.sales_grp) AS sales_grp,
         coalesce(p.volume, 0) AS budget_uc, coalesce(a.volume, 0) AS actual_uc
  FROM planned p
  FULL JOIN actual a ON a.fisc_per = p.fisc_per AND a.sales_grp IS NOT DISTINCT FROM p.sales_grp
)
SELECT *, actual_uc / nullif(budget_uc, 0) AS attainment,
       sum(budget_uc) OVER so_far AS budget_uc_ytd, sum(actual_uc) OVER so_far AS actual_uc_ytd
FROM pairs
WINDOW so_far AS (PARTITION BY sales_grp, left(fisc_per, 4) ORDER BY fisc_per)
