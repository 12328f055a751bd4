SELECT fisc_per, material,
       coalesce(sum(physical_case_qty) FILTER (sales_doc_type NOT IN ('YDME', 'ZMKT')), 0)
         AS financial_vol_pc,
       coalesce(sum(physical_case_qty), 0) AS marketing_vol_pc
FROM copa_items
WHERE material_type = 'ZFER' AND material NOT IN ('109580', '101209', '101210', '109800')
GROUP BY ALL
