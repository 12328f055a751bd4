WITH uploaded AS (
  SELECT fisc_per, customer, material, sum(typed_total) AS amount FROM off_invoice_discount_totals GROUP BY ALL
), invoiced AS (
  SELECT fisc_per, customer, sum(variable_disc_oninv) AS amount FROM invoice_condition_totals GROUP BY ALL
)
SELECT line_id, fisc_per,
       coalesce(line_vol_mix * p.ipp_discount, 0) AS ipp_discount,
       coalesce(line_vol_mix * uploaded.amount, 0) AS off_invoice_disc,
       coalesce(line_vol_mix * total_memo * mix_cust_total_uc, 0) AS memo_disc,
       coalesce(line_vol_mix * -sales_curve * mix_total_uc, 0) AS dfr_sales_curve,
       coalesce(line_vol_mix * invoiced.amount, 0) AS variable_disc_oninv
FROM line_volumes
LEFT JOIN price_adjustment_totals p USING (fisc_per, customer, material)
LEFT JOIN uploaded USING (fisc_per, customer, material)
LEFT JOIN vol_mix_customer_material USING (fisc_per, customer, material)
LEFT JOIN memo_condition_totals USING (fisc_per, customer)
LEFT JOIN invoiced USING (fisc_per, customer)
LEFT JOIN ledger_period_pools USING (fisc_per)
