WITH mapped AS (
  SELECT DISTINCT b.gl_account, b.cost_center, b.profit_center, b.func_area,
         b.gl_account IN ('865101000', '865101200') AND b.profit_center = 'PH12150121' AS central,
         CASE WHEN central THEN 'CU' ELSE coalesce(b.new_pl, 'OTHER') END AS operating_unit,
         CASE WHEN gl.class_per_bi IS NULL THEN 'UNASSIGNED'
              WHEN gl.class_per_bi = 'FA' THEN fa.class_per_bi
              ELSE replace(gl.class_per_bi, chr(160), '') END AS fs_hierarchy_1,
         gl.level3_opexpnl_class AS expense_class,
         cc.functional_reporting AS of_center,
         fa.functional_reporting AS of_area
  FROM ledger_union_balances b
  LEFT JOIN lookup_sheets gl ON gl.sheet = 'gl' AND gl.code = b.gl_account
  LEFT JOIN lookup_sheets cc ON cc.sheet = 'cc' AND cc.code = b.cost_center
  LEFT JOIN lookup_sheets fa ON fa.sheet = 'fa' AND fa.code = b.assigned_fa
)
SELECT gl_account, cost_center, profit_center, func_area, operating_unit, fs_hierarchy_1,
       CASE WHEN upper(fs_hierarchy_1) IN ('GROSS REVENUES', 'REVENUE DEDUCTIONS', 'COGS',
                   'DIRECT MARKETING EXPENSES', 'HO ALLOCATED COST', 'NET INTEREST', 'ALL OTHER',
                   'INCOME TAXES') THEN upper(fs_hierarchy_1)
            WHEN central THEN 'COMMERCIAL'
            WHEN expense_class = 'FREIGHT TPD' AND operating_unit = 'CU' THEN 'TRANSPORT'
            WHEN cost_center IS NOT NULL THEN of_center
            WHEN of_area IS NOT NULL THEN of_area
            WHEN profit_center IN ('PH12150100', 'PH12150109', 'PH12150153', 'PH12150200',
                   'PH12150225', 'PH1215F160') THEN 'WHSE & DISTRIBUTION'
            WHEN profit_center IN ('PH12157100', 'PH12157104', 'PH1215A075', 'PH1215A076')
              THEN 'COMMERCIAL'
            WHEN operating_unit = 'TU' THEN 'TRANSPORT'
            WHEN operating_unit IN ('MU', 'LU', 'HO') THEN 'WHSE & DISTRIBUTION'
            WHEN operating_unit IN ('CU', 'RSM') THEN 'COMMERCIAL'
            ELSE 'OTHER' END AS function
FROM mapped
