WITH surcharges AS (
  SELECT line_id, ipp_equip_rental, ipp_freight_charge FROM line_sums
), stacked AS (
  SELECT v.fisc_per, v.customer, v.material, g.* EXCLUDE (line_id, fisc_per),
         n.dfr_fixed_disc, n.dfr_variable_disc, n.dfr_pickup_disc, n.dfr_promo_disc, n.dfr_dmi,
         n.dfr_from_rms, n.total_discounts, v.line_vol_mix * m.total_memo AS dfr_memos,
         s.ipp_equip_rental, s.ipp_freight_charge
  FROM line_volumes v
  JOIN line_gross_revenue g ON g.line_id = v.line_id
  JOIN line_net_revenue n ON n.line_id = v.line_id
  JOIN surcharges s ON s.line_id = v.line_id
  LEFT JOIN memo_condition_totals m ON m.fisc_per = v.fisc_per AND m.customer = v.customer
  UNION ALL BY NAME
  SELECT fisc_per, customer, material, gross_revenue, total_discounts, dfr_sales_curve,
         if(source = 'ipp', gross_revenue, 0) AS ipp_discount,
         if(source = 'revenue_adj', gross_revenue, 0) AS revenue_adj, revenue_adj AS base_price
  FROM fact_adjustment_rows
  UNION ALL BY NAME
  SELECT fisc_per, customer, material, fixed_disc AS dfr_fixed_disc, variable_disc AS dfr_variable_disc,
         pickup_disc AS dfr_pickup_disc, promo_disc AS dfr_promo_disc, delivery_penalty AS dfr_del_pen_disc,
         fallout AS dfr_fallout, dmi AS dfr_dmi, dmi_fallout AS dfr_dmi_fallout,
         if(feed = 'memo', all_total, 0) AS dfr_memos
  FROM off_invoice_discount_totals
  UNION ALL BY NAME
  SELECT fisc_per, -ctm AS dfr_ctm FROM ledger_period_pools
)
SELECT fisc_per, customer, material, coalesce(COLUMNS(* EXCLUDE (fisc_per, customer, material)), 0)::DOUBLE
FROM stacked
