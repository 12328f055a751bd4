WITH used (code_kind, code, amount) AS (
  SELECT 'gl_account', gl_account, balance FROM gl_items
  UNION ALL SELECT 'cost_center', cost_center, balance FROM gl_items
  UNION ALL SELECT 'profit_center', profit_center, balance FROM gl_items
  UNION ALL SELECT 'func_area', func_area, balance FROM gl_items
  UNION ALL SELECT 'customer', customer, net_share FROM copa_items
  UNION ALL SELECT 'material', material, net_share FROM copa_items
), known (code_kind, code) AS (
  SELECT CASE sheet WHEN 'gl' THEN 'gl_account' WHEN 'cc' THEN 'cost_center'
                    WHEN 'pc' THEN 'profit_center' WHEN 'fa' THEN 'func_area' END, code
  FROM lookup_sheets
  UNION ALL SELECT 'customer', customer FROM current_outlets
  UNION ALL SELECT 'material', material FROM current_materials
)
SELECT code_kind, code, count(*) AS row_count, sum(coalesce(amount, 0)) AS amount
FROM used
ANTI JOIN known USING (code_kind, code)
WHERE code IS NOT NULL
GROUP BY ALL
