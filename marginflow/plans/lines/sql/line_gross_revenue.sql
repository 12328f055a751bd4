SELECT l.line_id, l.fisc_per,
       coalesce(t.base_price_adj, 0) AS base_price_adj,
       l.net - coalesce(t.base_price_adj, 0) AS base_price_excl_excise,
       l.excise::DOUBLE AS excise_from_copa,
       base_price_excl_excise + excise_from_copa AS base_price,
       (l.net + l.excise)::DOUBLE AS gross_revenue,
       gross_revenue * 1.12 AS gross_wholesale_price,
       coalesce(t.fixed_disc_oninv, 0) AS fixed_disc_oninv,
       coalesce(t.variable_disc_oninv, 0) AS variable_disc_oninv,
       coalesce(t.pickup_disc_oninv, 0) AS pickup_disc_oninv,
       l.promotion::DOUBLE AS promo_disc_oninv,
       coalesce(t.fixed_disc_oninv + t.variable_disc_oninv + t.pickup_disc_oninv, 0) + l.promotion
         AS total_disc_oninv
FROM line_sums l
LEFT JOIN invoice_condition_totals t
  ON t.bill_docnum = l.ref_docnum AND t.fisc_per = l.fisc_per AND t.customer = l.customer
 AND t.material = l.material AND t.plant = l.plant AND t.profit_center = l.profit_center
 AND t.sales_docnum = l.sales_docnum AND (l.fisc_per < '2024004' OR t.sales_itemnum = l.sales_itemnum)
