WITH cases AS (
  SELECT fisc_per, customer, material,
         coalesce(sum(physical_case_qty) FILTER (sales_doc_type NOT IN ('YDME', 'ZMKT')), 0) AS sold,
         coalesce(sum(physical_case_qty), 0) AS shipped
  FROM copa_items
  WHERE material NOT IN ('109580', '101209', '101210', '109800') AND customer NOT LIKE '899%'
  GROUP BY ALL
), cells AS (
  SELECT fisc_per, customer, material, bus_type_ext, trade_grp, sales_grp,
         sold * conv_full_case * conv_to_unit_case AS f,
         shipped * conv_full_case * conv_to_unit_case AS m
  FROM cases
  JOIN period_end_costs USING (fisc_per, material)
  LEFT JOIN current_outlets USING (customer)
)
SELECT fisc_per, customer, material, bus_type_ext, trade_grp, sales_grp,
       f::DOUBLE AS financial_vol_uc,
       f::DOUBLE / nullif(sum(f) OVER (PARTITION BY fisc_per), 0) AS mix_total_fin_uc,
       f::DOUBLE / nullif(sum(f) OVER (PARTITION BY fisc_per, sales_grp), 0) AS mix_salesgrp_fin_uc,
       m::DOUBLE AS marketing_vol_uc,
       m::DOUBLE / nullif(sum(m) OVER (PARTITION BY fisc_per), 0) AS mix_total_mktg_uc,
       m::DOUBLE / nullif(sum(m) OVER (PARTITION BY fisc_per, sales_grp), 0) AS mix_salesgrp_mktg_uc,
       m::DOUBLE / nullif(sum(m) OVER (PARTITION BY fisc_per, trade_grp), 0) AS mix_tradegrp_mktg_uc,
       m::DOUBLE / nullif(sum(m) OVER (PARTITION BY fisc_per, bus_type_ext), 0) AS mix_gtmt_mktg_uc
FROM cells
