WITH lines AS (
  SELECT l.* EXCLUDE (cases, net, excise, promotion, surcharges, ipp_equip_rental, ipp_freight_charge,
                      licensed_concentrate, other_concentrate),
         l.cases AS mktg_vol_pc,
         if(l.sales_doc_type IN ('YDME', 'ZMKT'), l.cases, 0) AS free_goods_vol_pc,
         mktg_vol_pc - free_goods_vol_pc AS financial_vol_pc,
         coalesce(c.conv_full_case, 0) AS to_full, coalesce(c.conv_to_unit_case, 0) AS to_unit
  FROM line_sums l
  LEFT JOIN period_end_costs c ON c.fisc_per = l.fisc_per AND c.material = l.material
)
SELECT * EXCLUDE (to_full, to_unit),
       (mktg_vol_pc * to_full)::DOUBLE AS mktg_vol_fpc,
       (free_goods_vol_pc * to_full)::DOUBLE AS free_goods_vol_fpc,
       (financial_vol_pc * to_full)::DOUBLE AS financial_vol_fpc,
       (mktg_vol_pc * to_full * to_unit)::DOUBLE AS mktg_vol_uc,
       (free_goods_vol_pc * to_full * to_unit)::DOUBLE AS free_goods_vol_uc,
       (financial_vol_pc * to_full * to_unit)::DOUBLE AS financial_vol_uc,
       coalesce(mktg_vol_uc / nullif(sum(mktg_vol_pc * to_full * to_unit) OVER cell, 0),
                1 / count(*) OVER cell) AS line_vol_mix
FROM lines
WINDOW cell AS (PARTITION BY fisc_per, customer, material)
