SELECT *, if(revenue_after_curve < -0.005, 'X', '') AS negative_revenue,
       if(gross_profit < -0.005, 'X', '') AS negative_gp,
       if(fdm_after_curve < -0.005, 'X', '') AS negative_fdm,
       if(operating_profit < -0.005, 'X', '') AS negative_op
FROM customer_ytd_totals
WHERE least(revenue_after_curve, gross_profit, fdm_after_curve, operating_profit) < -0.005
