WITH at_card AS (
  SELECT v.line_id, v.fisc_per,
         v.mktg_vol_pc * coalesce(max(r.cost_pc) FILTER (r.sheet = 'haulage'), 0) AS h,
         v.mktg_vol_pc * coalesce(max(r.cost_pc) FILTER (r.sheet = 'delivery'), 0) AS d,
         v.mktg_vol_pc * coalesce(max(r.cost_pc) FILTER (r.sheet = 'warehouse'), 0) AS w
  FROM line_volumes v
  LEFT JOIN current_materials m ON m.material = v.material
  LEFT JOIN lookup_sheets r
    ON r.plant = v.plant AND r.fisc_year = left(v.fisc_per, 4)::INTEGER AND r.package = m.package
   AND r.quantity = m.quantity AND upper(r.pack_size) = m.pack_size
  GROUP BY v.line_id, v.fisc_per, v.mktg_vol_pc
)
SELECT line_id, fisc_per,
       h::DOUBLE AS haulage_std,
       coalesce(total_costs * (h::DOUBLE / nullif(sum(h) OVER period, 0)), 0) AS haulage_total,
       haulage_total - haulage_std AS haulage_under_over,
       -d::DOUBLE AS delivery_std,
       -coalesce(delivery_pool * (d::DOUBLE / nullif(sum(d) OVER period, 0)), 0) AS delivery_total,
       delivery_total - delivery_std AS delivery_under_over,
       -w::DOUBLE AS warehouse_std,
       -coalesce(warehouse_pool * (w::DOUBLE / nullif(sum(w) OVER period, 0)), 0) AS warehouse_total,
       warehouse_total - warehouse_std AS warehouse_under_over,
       haulage_total + delivery_total + warehouse_total AS logistics_opex
FROM at_card
LEFT JOIN haulage_cost_pool USING (fisc_per)
LEFT JOIN ledger_period_pools USING (fisc_per)
WINDOW period AS (PARTITION BY fisc_per)
