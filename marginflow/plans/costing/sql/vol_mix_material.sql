WITH volumes AS (
  SELECT fisc_per, material, financial_vol_pc,
         coalesce(financial_vol_pc * conv_full_case * conv_to_unit_case, 0) AS financial,
         coalesce(marketing_vol_pc * conv_full_case * conv_to_unit_case, 0) AS marketing,
         coalesce(total_cogs_pc - management_fee_pc - concentrate_pc - haulage_pc, 0) AS rate
  FROM finished_material_volumes
  LEFT JOIN period_end_costs USING (fisc_per, material)
), variances AS (
  SELECT fisc_per, material, sum(uv) AS uv_total_cogs, sum(ppv) AS ppv_total_cogs,
         sum(srmv) AS srmv_total_cogs, sum(absorption) AS total_absorption, sum(brand_adj) AS brand_adj
  FROM material_component_costs
  GROUP BY ALL
)
SELECT fisc_per, material, financial_vol_pc,
       financial::DOUBLE AS financial_vol_uc, marketing::DOUBLE AS marketing_vol_uc,
       coalesce(financial::DOUBLE / nullif(sum(financial) OVER period, 0), 0) AS mix_total_uc,
       coalesce(marketing::DOUBLE / nullif(sum(marketing) OVER period, 0), 0) AS mix_marketing_uc,
       (financial_vol_pc * rate)::DOUBLE AS std_total_cogs,
       uv_total_cogs, ppv_total_cogs, srmv_total_cogs, total_absorption,
       uv_total_cogs + ppv_total_cogs + srmv_total_cogs + brand_adj AS total_variances,
       total_variances + total_absorption AS total_cogs_over_under,
       total_cogs_over_under / nullif(financial_vol_pc, 0) AS total_cogs_over_under_rate,
       std_total_cogs + total_cogs_over_under AS total_cogs,
       total_cogs / nullif(financial_vol_pc, 0) AS cogs_rate_total_cogs
FROM volumes
JOIN variances USING (fisc_per, material)
WINDOW period AS (PARTITION BY fisc_per)
