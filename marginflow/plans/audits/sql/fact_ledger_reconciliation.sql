WITH sides AS (
  SELECT fisc_per, fs_items, balance FROM gl_balances
  UNION ALL BY NAME
  SELECT fisc_per,
         unnest(['Gross Revenues', 'Revenue Deductions', 'COGS', 'Transport',
                 'Logistic Operating Expenses (Whse & Distribution)', 'Direct Marketing Expenses',
                 'Commercial Operating Expenses (Commercial)']) AS fs_items,
         unnest([-gross_revenue - other_rev, total_discounts, total_cogs, -delivery_total,
                 -warehouse_total, tme, selling_expenses + cold_drink_operations]) AS amount
  FROM line_fact
), totals AS (
  SELECT fisc_per, fs_items, coalesce(sum(balance), 0)::DECIMAL(38, 2) AS ledger_amount,
         coalesce(fsum(amount), 0) AS fact_amount
  FROM sides
  GROUP BY ALL
)
SELECT *, if(abs(ledger_amount - fact_amount) < 1, 0, ledger_amount - fact_amount) AS difference,
       difference = 0 AS balanced
FROM totals
