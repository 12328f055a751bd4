SELECT f.fisc_per, pc.trade_grp,
       -coalesce(sum(f.amnt_gross_rev), 0) AS revenue_adj,
       -coalesce(sum(f.amount) FILTER (f.disc_type = 'DFR Fixed Discount'), 0) AS fixed_disc,
       -coalesce(sum(f.amount) FILTER (f.disc_type = 'DFR Variable Discount'), 0) AS variable_disc,
       -coalesce(sum(f.amount) FILTER (f.disc_type = 'DFR Pick-up Discount'), 0) AS pickup_disc,
       -coalesce(sum(f.amount) FILTER (f.disc_type = 'DFR Promo'), 0) AS promo_disc,
       -coalesce(sum(f.amount) FILTER (f.disc_type = 'DFR DMI'), 0) AS dmi
FROM finance_feeds f
LEFT JOIN lookup_sheets pc ON pc.sheet = 'pc' AND pc.code = f.profit_center
WHERE f.feed = 'revenue_adj'
GROUP BY ALL
