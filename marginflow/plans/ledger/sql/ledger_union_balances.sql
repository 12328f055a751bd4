SELECT DISTINCT b.fisc_year, b.fisc_per, b.gl_account, b.cost_center, b.profit_center, b.func_area,
       coalesce(b.func_area, CASE WHEN pc.new_pl = 'MU' THEN 'B30'
                                  WHEN pc.new_pl IN ('LU', 'CU', 'HO') THEN 'B24'
                                  WHEN pc.new_pl = 'TU' THEN 'B23' END) AS assigned_fa,
       pc.new_pl, b.debit, b.credit, b.balance
FROM sums_per_ledger b
LEFT JOIN lookup_sheets pc ON pc.sheet = 'pc' AND pc.code = b.profit_center
