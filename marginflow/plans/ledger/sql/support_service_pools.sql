WITH expenses AS (
  SELECT b.fisc_per, b.balance, cc.profit_tool2, cc.profit_tool3
  FROM gl_balances b
  JOIN lookup_sheets gl ON gl.sheet = 'gl' AND gl.code = b.gl_account
  JOIN lookup_sheets cc ON cc.sheet = 'cc' AND cc.code = b.cost_center
  WHERE b.cdo = 'no' AND gl.pnl_level1_class = 'Operating Expenses'
)
SELECT fisc_per, profit_tool3 AS support_function, sum(balance)::DECIMAL(38, 2) AS amount
FROM expenses
WHERE profit_tool3 IN ('Technology', 'People', 'Finance', 'Legal', 'Corporate & Regulatory Affairs',
                       'General Management', 'Strategic Planning', 'Special Admin')
GROUP BY ALL
UNION ALL
SELECT fisc_per, profit_tool2, sum(balance)::DECIMAL(38, 2)
FROM expenses
WHERE profit_tool2 = 'Other Subs'
GROUP BY ALL
