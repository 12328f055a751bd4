WITH pools (fisc_per, pool, owed) AS (
  SELECT fisc_per, 'haulage', total_costs FROM haulage_cost_pool
  UNION ALL SELECT fisc_per, 'delivery', delivery_pool FROM ledger_period_pools
  UNION ALL SELECT fisc_per, 'warehouse', warehouse_pool FROM ledger_period_pools
  UNION ALL SELECT fisc_per, 'selling', sum(sell_exp) FROM selling_expense_pools GROUP BY ALL
  UNION ALL SELECT fisc_per, 'support', sum(amount) FROM support_service_pools GROUP BY ALL
), lines (fisc_per, pool, carried) AS (
  SELECT fisc_per, 'haulage', sum(haulage_total) FROM line_logistics_costs GROUP BY ALL
  UNION ALL SELECT fisc_per, 'delivery', -sum(delivery_total) FROM line_logistics_costs GROUP BY ALL
  UNION ALL SELECT fisc_per, 'warehouse', -sum(warehouse_total) FROM line_logistics_costs GROUP BY ALL
  UNION ALL SELECT fisc_per, 'selling', sum(selling_expenses) FROM selling_expense_allocation GROUP BY ALL
  UNION ALL SELECT fisc_per, 'support', sum(support_services) FROM support_service_allocation GROUP BY ALL
), expected AS (
  SELECT fisc_per, unnest(['haulage', 'delivery', 'warehouse', 'selling', 'support']) AS pool
  FROM (SELECT fisc_per FROM line_volumes UNION SELECT fisc_per FROM ledger_period_pools)
)
SELECT fisc_per, pool, coalesce(owed, 0) AS pool_amount, coalesce(carried, 0) AS allocated,
       if(abs(pool_amount - allocated) < 1, 0, pool_amount - allocated) AS difference,
       difference = 0 AS balanced
FROM expected
LEFT JOIN pools USING (fisc_per, pool)
LEFT JOIN lines USING (fisc_per, pool)
