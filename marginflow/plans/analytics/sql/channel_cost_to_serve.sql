WITH routes AS (
  SELECT left(fisc_per, 4)::INTEGER AS fisc_year, channel, service_model,
         count(DISTINCT customer) AS customers, sum(mktg_vol_uc) AS mktg_vol_uc,
         sum(revenue_after_curve) AS revenue_after_curve, sum(operating_profit) AS operating_profit,
         -sum(delivery_total + warehouse_total) AS logistics_cost,
         sum(tme + selling_expenses) AS commercial_cost, sum(cold_drink_operations) AS equipment_cost
  FROM line_fact
  LEFT JOIN current_outlets USING (customer)
  GROUP BY ALL
)
SELECT *, if(abs(mktg_vol_uc) < 0.001, NULL, (logistics_cost + commercial_cost + equipment_cost) / mktg_vol_uc)
         AS cost_per_uc
FROM routes
