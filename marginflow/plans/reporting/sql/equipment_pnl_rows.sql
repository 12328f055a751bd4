SELECT fisc_per, customer, NULL::VARCHAR AS material, 'Actuals' AS scenario,
       'cold_drink_operations' AS profit_loss_item, 'CDO' AS profit_loss_component, 0::DOUBLE AS volume,
       sum(cdo_cost) AS amount_lc, 'PHP' AS currency_lc, sum(cdo_cost * exchange_rate) AS amount_gc,
       'EUR' AS currency_gc
FROM equipment_cost_allocation
LEFT JOIN period_exchange_rates USING (fisc_per)
GROUP BY fisc_per, customer
