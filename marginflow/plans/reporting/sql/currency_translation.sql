SELECT fisc_per, customer, amount_lc, exchange_rate, (amount_lc * exchange_rate)::DOUBLE AS amount_gc
FROM (SELECT fisc_per, customer, sum(coalesce(revenue, 0)) AS amount_lc FROM copa_items GROUP BY ALL)
LEFT JOIN period_exchange_rates USING (fisc_per)
