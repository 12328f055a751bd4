WITH grouped AS (
  SELECT *,
         CASE WHEN component IN ('concentrate', 'imp_mother_sku_upl', 'management_fee', 'haulage',
                                 'excise_tax') THEN component
              WHEN component SIMILAR TO 'compounding|sugar_sweetner|his_ace_k|other_ing.*' THEN 'ingredient'
              WHEN component SIMILAR TO 'pack_filling_(oh_fixed|dep)_.*' THEN 'fixed'
              WHEN component SIMILAR TO 'energy|distilling_cost|(tolling_fee|pack_filling)_.*' THEN 'variable'
              ELSE 'packaging' END AS kind
  FROM material_component_costs
), rates AS (
  SELECT fisc_per, material,
         sum((uv + ppv + srmv + brand_adj) / nullif(financial_vol_pc, 0)) FILTER (kind = 'concentrate')
           AS concentrate,
         sum(cogs_rate) FILTER (kind = 'packaging') AS packaging,
         sum(cogs_rate) FILTER (kind IN ('ingredient', 'packaging')) AS commodities,
         sum(cogs_rate) FILTER (kind = 'excise_tax') AS excise,
         sum(cogs_rate) FILTER (kind = 'imp_mother_sku_upl') AS imported,
         sum(cogs_rate) FILTER (kind = 'variable') AS variable,
         sum(cogs_rate) FILTER (kind = 'fixed') AS fixed
  FROM grouped
  GROUP BY ALL
)
SELECT v.line_id, v.fisc_per,
       s.cogs_concentrate + coalesce(v.financial_vol_pc * r.concentrate, 0) AS cogs_concentrate_total,
       coalesce(v.financial_vol_pc * r.packaging, 0) AS cogs_packaging_materials_total,
       coalesce(v.financial_vol_pc * r.commodities, 0) AS cogs_commodities_total,
       coalesce(v.financial_vol_pc * r.excise, 0) AS cogs_excise_total,
       coalesce(v.financial_vol_pc * r.imported, 0) AS cogs_imp_mother_sku_upl_total,
       coalesce(v.financial_vol_pc * r.variable, 0) AS cogs_variable_total,
       coalesce(v.financial_vol_pc * r.fixed, 0) AS cogs_fixed_total,
       cogs_variable_total + cogs_fixed_total AS cogs_conversion_cost_total,
       cogs_concentrate_total + cogs_commodities_total + cogs_excise_total + cogs_imp_mother_sku_upl_total
         + cogs_conversion_cost_total + l.haulage_total AS total_cogs_portfolio
FROM line_volumes v
JOIN line_standard_cogs s ON s.line_id = v.line_id
JOIN line_logistics_costs l ON l.line_id = v.line_id
LEFT JOIN rates r ON r.fisc_per = v.fisc_per AND r.material = v.material
