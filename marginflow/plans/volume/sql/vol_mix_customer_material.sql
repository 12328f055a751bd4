WITH cases AS (
  SELECT fisc_per, customer, material,
         coalesce(sum(physical_case_qty) FILTER (sales_doc_type NOT IN ('YDME', 'ZMKT')), 0) AS sold,
         coalesce(sum(physical_case_qty), 0) AS shipped
  FROM copa_items
  WHERE material_type = 'ZFER' AND material NOT IN ('109580', '101209', '101210', '109800')
    AND customer NOT LIKE '899%'
  GROUP BY ALL
), cells AS (
  SELECT fisc_per, customer, material, sold * conv_full_case * conv_to_unit_case AS f,
         shipped * conv_full_case * conv_to_unit_case AS m
  FROM cases
  LEFT JOIN period_end_costs USING (fisc_per, material)
)
SELECT fisc_per, customer, material,
       f::DOUBLE AS financial_vol_uc,
       f::DOUBLE / nullif(sum(f) OVER whole, 0) AS mix_total_uc,
       f::DOUBLE / nullif(sum(f) OVER buyer, 0) AS mix_cust_total_uc,
       f::DOUBLE / nullif(sum(f) OVER product, 0) AS mix_mat_total_uc,
       m::DOUBLE AS marketing_vol_uc,
       m::DOUBLE / nullif(sum(m) OVER whole, 0) AS mix_total_mktg_uc,
       m::DOUBLE / nullif(sum(m) OVER buyer, 0) AS mix_cust_total_marketing_uc,
       m::DOUBLE / nullif(sum(m) OVER product, 0) AS mix_mat_total_marketing_uc
FROM cells
WINDOW whole AS (PARTITION BY fisc_per), buyer AS (PARTITION BY fisc_per, customer),
       product AS (PARTITION BY fisc_per, material)
