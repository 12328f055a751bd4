WITH placed AS (
  SELECT f.* EXCLUDE (trade_grp), coalesce(o.bus_type_ext, 'xx') AS bus_type_ext,
         coalesce(o.trade_grp, 'xx') AS trade_grp, coalesce(o.sales_grp, 'xx') AS sales_grp
  FROM line_fact f
  LEFT JOIN current_outlets o ON o.customer = f.customer
)
SELECT fisc_per, (3 - bit_count(grouping(bus_type_ext, trade_grp, sales_grp)))::INTEGER AS level,
       bus_type_ext, trade_grp, sales_grp, sum(mktg_vol_uc) AS mktg_vol_uc,
       sum(gross_revenue) AS gross_revenue, sum(total_discounts) AS total_discounts,
       sum(revenue_after_curve) AS revenue_after_curve, sum(total_cogs) AS total_cogs,
       sum(fdm_after_curve) AS fdm_after_curve, sum(operating_profit) AS operating_profit
FROM placed
GROUP BY fisc_per, ROLLUP (bus_type_ext, trade_grp, sales_grp)
