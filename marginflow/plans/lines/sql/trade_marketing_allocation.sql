SELECT v.line_id, v.fisc_per,
       v.line_vol_mix * (coalesce(own.expense * h.mix_gtmt_mktg_uc, 0)
                         + coalesce(shared.expense * h.mix_total_mktg_uc, 0)) AS tme,
       v.line_vol_mix * coalesce(own.curve * h.mix_gtmt_mktg_uc, 0) AS tme_curve,
       tme + tme_curve AS tme_incl_curve
FROM line_volumes v
LEFT JOIN vol_mix_sales_hierarchy h USING (fisc_per, customer, material)
LEFT JOIN trade_marketing_pools own
  ON own.fisc_per = v.fisc_per AND own.bus_type_ext = nullif(h.bus_type_ext, 'xx')
LEFT JOIN trade_marketing_pools shared ON shared.fisc_per = v.fisc_per AND shared.bus_type_ext = 'xx'
