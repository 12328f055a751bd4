SELECT v.line_id, v.fisc_per,
       coalesce(v.financial_vol_pc * c.excise_tax_pc, 0)::DOUBLE AS excise_tax_std,
       coalesce(v.financial_vol_pc * c.commodities_cogs_pc, 0)::DOUBLE AS commodities_std_cost,
       coalesce(v.financial_vol_pc * c.conversion_cost_pc, 0)::DOUBLE AS conversion_std_cost,
       coalesce(v.financial_vol_pc * m.total_cogs_over_under_rate, 0) AS cogs_under_over,
       if(v.fisc_per < '2024001' AND contains(o.sales_grp_desc, 'NKA'),
          n.total_disc_oninv - list_sum(n.deferred), 0) AS nka_discount,
       if(v.fisc_per < '2024001',
          0.907 * (n.gross_revenue - excise_tax_std) - nka_discount,
          n.gross_revenue - excise_tax_std - abs(n.total_disc_oninv)
            - list_sum([abs(d) FOR d IN n.deferred])) AS nsr_base_incidence,
       if(c.incidence_rate_pc <> 0, nsr_base_incidence * c.incidence_rate_pc,
          coalesce(v.financial_vol_pc * (c.concentrate_pc + c.management_fee_pc), 0)) AS cogs_concentrate
FROM line_volumes v
JOIN (SELECT *, [dfr_fixed_disc, dfr_variable_disc, dfr_pickup_disc, dfr_promo_disc] AS deferred
      FROM line_net_revenue) n ON n.line_id = v.line_id
LEFT JOIN period_end_costs c ON c.fisc_per = v.fisc_per AND c.material = v.material
LEFT JOIN vol_mix_material m ON m.fisc_per = v.fisc_per AND m.material = v.material
LEFT JOIN current_outlets o ON o.customer = v.customer
