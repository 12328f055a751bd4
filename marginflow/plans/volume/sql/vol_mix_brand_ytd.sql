WITH volumes AS (
  SELECT fisc_per, material, major_brand, ytd_vol_pc * conv_full_case * conv_to_unit_case AS volume
  FROM running_volume_all_years
  JOIN current_materials USING (material)
  LEFT JOIN period_end_costs USING (fisc_per, material)
)
SELECT fisc_per, material, left(fisc_per, 4)::INTEGER AS fisc_year, major_brand,
       volume::DOUBLE AS mktg_vol_uc_ytd,
       (sum(volume) OVER (PARTITION BY fisc_per, major_brand))::DOUBLE AS total_brand_qty_uc_ytd,
       mktg_vol_uc_ytd / nullif(total_brand_qty_uc_ytd, 0) AS mix_brand_uc_ytd
FROM volumes
