WITH wide AS (
  SELECT * EXCLUDE (source, line_id, customer, material, trade_grp, fdm_after_curve, fdm_before_curve,
                    cold_drink_operations)
  FROM line_fact
  UNION ALL BY NAME
  SELECT * EXCLUDE (customer, material, gross_revenue, total_discounts, dfr_sales_curve, nsr_after_curve)
  FROM gross_to_net_waterfall
  UNION ALL BY NAME SELECT fisc_per, misc_revenue, discounts_not_used FROM fact_adjustment_rows
  UNION ALL BY NAME SELECT fisc_per, COLUMNS('^free_goods|_fpc$') FROM line_volumes
  UNION ALL BY NAME SELECT * EXCLUDE (line_id) FROM line_standard_cogs
  UNION ALL BY NAME SELECT * EXCLUDE (line_id, total_cogs_portfolio) FROM line_portfolio_cogs
  UNION ALL BY NAME SELECT * EXCLUDE (line_id, delivery_total, warehouse_total) FROM line_logistics_costs
  UNION ALL BY NAME SELECT fisc_per, tme_incl_curve FROM trade_marketing_allocation
  UNION ALL BY NAME
  SELECT fisc_per, licensed_concentrate AS cogs_conctr_licensed, other_concentrate AS cogs_conctr_other
  FROM line_sums
), periods AS (
  SELECT fisc_per, count(*) AS row_count FROM line_fact GROUP BY ALL
), components AS (
  SELECT DISTINCT component FROM material_component_costs
  WHERE component NOT IN ('concentrate', 'imp_mother_sku_upl', 'management_fee', 'haulage', 'excise_tax')
), component_sums AS (
  SELECT fisc_per, component, fsum(v.financial_vol_pc * c.cogs_rate) AS val
  FROM line_volumes v JOIN material_component_costs c USING (fisc_per, material)
  GROUP BY ALL
), items AS (
  SELECT fisc_per, item, row_count, val
  FROM (SELECT fisc_per, coalesce(fsum(COLUMNS(* EXCLUDE (fisc_per))), 0) FROM wide GROUP BY fisc_per)
  UNPIVOT (val FOR item IN (COLUMNS(* EXCLUDE (fisc_per))))
  JOIN periods USING (fisc_per)
  UNION ALL
  SELECT fisc_per, 'cogs_' || component || '_total', row_count, coalesce(val, 0)
  FROM (SELECT *, unnest((SELECT list(component) FROM components)) AS component FROM periods)
  LEFT JOIN component_sums USING (fisc_per, component)
  UNION ALL
  SELECT fisc_per, profit_loss_item, count(*), fsum(amount_lc) FROM equipment_pnl_rows GROUP BY ALL
)
SELECT fisc_per, item AS profit_loss_item,
       CASE WHEN contains(item, '_vol_') THEN 'Volume'
            WHEN item = 'cold_drink_operations' THEN 'CDO'
            WHEN item IN ('gross_revenue', 'excise_from_copa', 'base_price', 'base_price_excl_excise',
                          'base_price_adj_w_ipp', 'ipp_discount', 'gross_wholesale_price')
              THEN 'Gross Revenue' END AS profit_loss_component,
       row_count,
       CASE profit_loss_component WHEN 'Volume' THEN val WHEN 'CDO' THEN 0 END AS volume,
       if(contains(item, '_vol_'), NULL, val) AS amount_lc,
       amount_lc * exchange_rate AS amount_gc
FROM items
LEFT JOIN period_exchange_rates USING (fisc_per)
