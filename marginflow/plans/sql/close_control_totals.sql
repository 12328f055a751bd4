WITH written (table_name, fisc_per, control) AS (
  SELECT 'gl_balances', fisc_per, balance::DOUBLE FROM gl_balances
  UNION ALL SELECT 'vol_mix_customer_material', fisc_per, marketing_vol_uc FROM vol_mix_customer_material
  UNION ALL SELECT 'vol_mix_sales_hierarchy', fisc_per, marketing_vol_uc FROM vol_mix_sales_hierarchy
  UNION ALL SELECT 'vol_mix_brand_ytd', fisc_per, mktg_vol_uc_ytd FROM vol_mix_brand_ytd
  UNION ALL SELECT 'vol_mix_material', fisc_per, total_cogs FROM vol_mix_material
  UNION ALL SELECT 'equipment_cost_allocation', fisc_per, cdo_cost FROM equipment_cost_allocation
  UNION ALL SELECT 'line_fact', fisc_per, operating_profit FROM line_fact
  UNION ALL SELECT 'pnl_long', fisc_per, amount_lc FROM pnl_long
  UNION ALL SELECT 'negative_customer_performance', fisc_per, operating_profit
  FROM negative_customer_performance
)
SELECT table_name, fisc_per, count(*) AS row_count, coalesce(fsum(control), 0) AS control_total
FROM written
GROUP BY ALL
