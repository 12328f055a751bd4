WITH budget AS (
  SELECT fisc_per, bus_type_ext, trade_grp, sales_grp_desc, sum(coalesce(mgsv_ucs, 0)) AS v
  FROM finance_feeds
  WHERE feed = 'budget'
  GROUP BY ALL
)
SELECT fisc_per, bus_type_ext, trade_grp, sales_grp_desc,
       coalesce((SELECT min(o.sales_grp) FROM current_outlets o WHERE o.sales_grp_desc = b.sales_grp_desc),
                sales_grp_desc) AS sales_grp,
       v AS marketing_vol_uc,
       v::DOUBLE / nullif(sum(v) OVER (PARTITION BY fisc_per), 0) AS mix_total_mktg_uc,
       v::DOUBLE / nullif(sum(v) OVER (PARTITION BY fisc_per, trade_grp), 0) AS mix_tradegrp_mktg_uc,
       v::DOUBLE / nullif(sum(v) OVER (PARTITION BY fisc_per, bus_type_ext), 0) AS mix_gtmt_mktg_uc
FROM budget b
