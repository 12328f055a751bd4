WITH items AS (
  SELECT *, contains(profit_loss_item, '_vol_') AS is_volume
  FROM (SELECT * EXCLUDE (fdm_after_curve, fdm_before_curve, cold_drink_operations) FROM line_fact)
  UNPIVOT (val FOR profit_loss_item IN (
    COLUMNS(* EXCLUDE (source, line_id, fisc_per, customer, material, trade_grp))))
)
SELECT source, line_id, fisc_per, customer, material, trade_grp, profit_loss_item, 'Actuals' AS scenario,
       CASE WHEN is_volume THEN 'Volume' WHEN profit_loss_item = 'gross_revenue' THEN 'Gross Revenue' END
         AS profit_loss_component,
       if(is_volume, val, NULL) AS volume,
       if(is_volume, NULL, val) AS amount_lc,
       if(is_volume, NULL, 'PHP') AS currency_lc,
       amount_lc * exchange_rate AS amount_gc,
       if(is_volume, NULL, 'EUR') AS currency_gc
FROM items
LEFT JOIN period_exchange_rates USING (fisc_per)
