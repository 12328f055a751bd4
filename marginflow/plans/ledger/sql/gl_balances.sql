SELECT b.fisc_year, b.fisc_per, b.gl_account, b.cost_center, b.profit_center, b.func_area,
       b.assigned_fa, b.new_pl, gl.class_per_bi, gl.level3_opexpnl_class AS classification_int,
       f.fs_hierarchy_1, f.function, f.operating_unit,
       CASE WHEN f.function = 'TRANSPORT' THEN 'Transport'
            WHEN f.function IN ('WHSE & DISTRIBUTION', 'MANUFACTURING', 'MANUF')
              THEN 'Logistic Operating Expenses (Whse & Distribution)'
            WHEN f.function IN ('COMMERCIAL', 'Modern Trade')
              THEN 'Commercial Operating Expenses (Commercial)'
            WHEN f.fs_hierarchy_1 IN ('Gross Revenues', 'Revenue Deductions', 'COGS',
                   'Direct Marketing Expenses', 'Net Interest', 'All Other', 'Income Taxes')
              THEN f.fs_hierarchy_1
            WHEN contains(f.fs_hierarchy_1, 'HO') THEN 'COGS'
            ELSE 'Support Services (General & Administrative)' END AS fs_items,
       CASE WHEN gl.cdo_tagging = 'CDO' THEN 'yes'
            WHEN gl.cdo_tagging IS NULL AND gl.pnl_level1_class = 'Operating Expenses'
                 AND cc.profit_tool2 = 'CDO' THEN 'yes'
            ELSE 'no' END AS cdo,
       sum(b.debit) AS debit, sum(b.credit) AS credit, sum(b.balance) AS balance
FROM ledger_union_balances b
JOIN ledger_function_assignment f
  ON f.gl_account = b.gl_account AND f.cost_center IS NOT DISTINCT FROM b.cost_center
 AND f.profit_center IS NOT DISTINCT FROM b.profit_center
 AND f.func_area IS NOT DISTINCT FROM b.func_area
LEFT JOIN lookup_sheets gl ON gl.sheet = 'gl' AND gl.code = b.gl_account
LEFT JOIN lookup_sheets cc ON cc.sheet = 'cc' AND cc.code = b.cost_center
GROUP BY ALL
