WITH materials AS (
  SELECT left(fisc_per, 4)::INTEGER AS fisc_year, sales_grp, material,
         sum(fdm_after_curve) AS fdm_after_curve, sum(mktg_vol_uc) AS mktg_vol_uc,
         count(DISTINCT customer) AS customers
  FROM line_fact
  JOIN current_outlets USING (customer)
  WHERE material IS NOT NULL AND sales_grp IS NOT NULL
  GROUP BY ALL
)
SELECT fisc_year, sales_grp, material,
       (row_number() OVER (PARTITION BY fisc_year, sales_grp
                           ORDER BY round(fdm_after_curve, 2), material))::INTEGER AS loss_rank,
       fdm_after_curve, mktg_vol_uc, customers
FROM materials
WHERE fdm_after_curve < -0.005
QUALIFY loss_rank <= 5
