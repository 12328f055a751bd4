SELECT b.fisc_per, s.bus_type_ext, s.trade_grp, s.sales_grp, sum(b.balance)::DECIMAL(38, 2) AS sell_exp
FROM gl_balances b
LEFT JOIN lookup_sheets s
  ON s.sheet = if(b.cost_center IS NULL, 'pc', 'cc') AND s.code = coalesce(b.cost_center, b.profit_center)
WHERE b.fs_items = 'Commercial Operating Expenses (Commercial)' AND b.cdo = 'no'
GROUP BY ALL
