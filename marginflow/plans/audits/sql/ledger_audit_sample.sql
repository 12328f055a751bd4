WITH debits AS (
  SELECT comp_code, fisc_year, acc_docnum, item_num, gl_account, debit_amount::DECIMAL(38, 2) AS debit_amount,
         sum(debit_amount) OVER (PARTITION BY comp_code, fisc_year ORDER BY acc_docnum, item_num)
           AS running_debit,
         sum(debit_amount) OVER (PARTITION BY comp_code, fisc_year) AS whole
  FROM (SELECT DISTINCT * FROM gl_items WHERE ledger = '0L' AND debit_amount > 0)
)
SELECT d.* EXCLUDE (whole), count(*)::INTEGER AS hits
FROM debits d
JOIN range(1, 101) marks (k)
  ON (2 * k - 1) * whole > 200 * (running_debit - debit_amount) AND (2 * k - 1) * whole <= 200 * running_debit
GROUP BY ALL
