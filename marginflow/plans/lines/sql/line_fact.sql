WITH stacked AS (
  SELECT 'line' AS source, line_id, fisc_per, customer, material, mktg_vol_pc, mktg_vol_uc,
         financial_vol_pc, financial_vol_uc, gross_revenue, total_discounts, other_rev_cust,
         cogs_concentrate + commodities_std_cost + excise_tax_std + conversion_std_cost + cogs_under_over
           + haulage_total AS total_cogs,
         total_cogs_portfolio, delivery_total, warehouse_total, tme, tme_curve, selling_expenses
  FROM line_volumes
  JOIN line_net_revenue USING (line_id, fisc_per)
  JOIN line_standard_cogs USING (line_id, fisc_per)
  JOIN line_portfolio_cogs USING (line_id, fisc_per)
  JOIN line_logistics_costs USING (line_id, fisc_per)
  JOIN trade_marketing_allocation USING (line_id, fisc_per)
  JOIN selling_expense_allocation USING (line_id, fisc_per)
  UNION ALL BY NAME
  SELECT * FROM fact_adjustment_rows
), filled AS (
  SELECT source, line_id, fisc_per, customer, material, trade_grp,
         coalesce(COLUMNS(* EXCLUDE (source, line_id, fisc_per, customer, material, trade_grp)), 0)::DOUBLE
  FROM stacked
)
SELECT source, line_id, fisc_per, customer, material, trade_grp, mktg_vol_pc, mktg_vol_uc,
       financial_vol_pc, financial_vol_uc, gross_revenue, total_discounts, dfr_sales_curve, other_rev,
       other_rev_cust,
       other_rev - other_rev_cust AS other_rev_non_cust,
       gross_revenue - total_discounts AS nsr_after_curve,
       nsr_after_curve + dfr_sales_curve AS nsr_before_curve,
       nsr_after_curve + other_rev AS revenue_after_curve,
       revenue_after_curve - dfr_sales_curve AS revenue_before_curve,
       total_cogs, total_cogs_portfolio, delivery_total, warehouse_total,
       revenue_after_curve - total_cogs + delivery_total + warehouse_total AS fdm_after_curve,
       fdm_after_curve - dfr_sales_curve AS fdm_before_curve,
       tme, tme_curve, selling_expenses, cold_drink_operations,
       fdm_after_curve - tme - selling_expenses - cold_drink_operations AS operating_profit
FROM filled
