WITH priced AS (
  SELECT v.fisc_per, v.material, v.financial_vol_pc AS cases, c.concentrate_support_pc AS support,
         c.* EXCLUDE (fisc_per, material, fisc_year, start_at, end_at, conv_full_case,
                      conv_to_unit_case, incidence_rate_pc, concentrate_support_pc,
                      commodities_cogs_pc, conversion_cost_pc, total_cogs_pc)
  FROM finished_material_volumes v
  LEFT JOIN period_end_costs c ON c.fisc_per = v.fisc_per AND c.material = v.material
), components AS (
  SELECT fisc_per, material, left(rate_name, -3) AS component, cases,
         cases * coalesce(rate, 0) AS standard, cases * coalesce(support, 0) AS supported
  FROM priced UNPIVOT INCLUDE NULLS (rate FOR rate_name IN (COLUMNS('_pc$')))
), shares AS (
  SELECT *, coalesce(standard::DOUBLE / nullif(sum(standard) OVER peers, 0), 0) AS mix,
         coalesce(supported::DOUBLE / nullif(sum(supported) OVER peers, 0), 0) AS support_mix
  FROM components
  WINDOW peers AS (PARTITION BY fisc_per, component)
)
SELECT s.fisc_per, s.material, s.component, s.cases AS financial_vol_pc, s.standard::DOUBLE AS std_cost,
       s.mix,
       s.mix * coalesce(t.total_uv, 0) AS uv,
       if(s.component = 'concentrate' AND s.fisc_per >= '2024001', s.support_mix, s.mix)
         * coalesce(t.total_ppv, 0) AS ppv,
       s.mix * coalesce(t.total_srmv, 0) AS srmv,
       s.mix * coalesce(t.total_abs, 0) AS absorption,
       if(s.component = 'concentrate', coalesce(a.adjustment * b.mix_brand_uc_ytd, 0), 0) AS brand_adj,
       std_cost + uv + ppv + srmv + absorption + brand_adj AS cogs,
       coalesce(cogs / nullif(s.cases, 0), 0) AS cogs_rate
FROM shares s
LEFT JOIN variance_feed_totals t ON t.fisc_per = s.fisc_per AND t.component = s.component
LEFT JOIN vol_mix_brand_ytd b ON b.fisc_per = s.fisc_per AND b.material = s.material
LEFT JOIN brand_adjustment_totals a ON a.fisc_per = b.fisc_per AND a.major_brand = b.major_brand
