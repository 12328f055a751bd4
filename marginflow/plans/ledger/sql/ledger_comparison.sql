SELECT fisc_year, fisc_per, gl_account, cost_center, profit_center, func_area,
       max(COLUMNS('^(debit|credit|balance)$')) FILTER (ledger = 'L1') AS "local_\1",
       max(COLUMNS('^(debit|credit|balance)$')) FILTER (ledger = '0L') AS "leading_\1",
       count(*) > count(DISTINCT (debit, credit, balance)) AS mirrored
FROM sums_per_ledger
GROUP BY ALL
