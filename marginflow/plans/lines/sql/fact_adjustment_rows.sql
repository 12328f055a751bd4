WITH stacked AS (
  SELECT 'ipp' AS source, fisc_per, customer, material, ipp_discount AS gross_revenue
  FROM price_adjustment_totals
  UNION ALL BY NAME
  SELECT 'revenue_adj' AS source, fisc_per, trade_grp, revenue_adj AS gross_revenue
  FROM revenue_adjustment_totals
  UNION ALL BY NAME
  SELECT 'discount' AS source, fisc_per, customer, material, sum(typed_total) AS total_discounts
  FROM off_invoice_discount_totals
  GROUP BY ALL
  UNION ALL BY NAME
  SELECT 'ledger' AS source, fisc_per, -(ctm + sales_curve) AS total_discounts,
         -sales_curve AS dfr_sales_curve, -other_revenue AS other_rev
  FROM ledger_period_pools
  UNION ALL BY NAME
  SELECT 'component' AS source, * FROM ledger_component_totals
  UNION ALL BY NAME
  SELECT 'cdo' AS source, fisc_per, customer, sum(cdo_cost) AS cold_drink_operations
  FROM equipment_cost_allocation
  GROUP BY ALL
)
SELECT source, fisc_per, customer, material, trade_grp,
       coalesce(COLUMNS(* EXCLUDE (source, fisc_per, customer, material, trade_grp)), 0)::DOUBLE
FROM stacked
