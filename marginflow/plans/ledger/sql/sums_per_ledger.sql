SELECT i.ledger, h.fisc_year, h.fisc_per, i.gl_account, i.cost_center, i.profit_center, i.func_area,
       sum(coalesce(i.debit_amount, 0))::DECIMAL(38, 5) AS debit,
       sum(coalesce(i.credit_amount, 0))::DECIMAL(38, 5) AS credit,
       sum(coalesce(i.balance, 0))::DECIMAL(38, 5) AS balance
FROM gl_items i
JOIN gl_header h ON h.acc_docnum = i.acc_docnum AND h.fisc_year = i.fisc_year
WHERE h.comp_code = '1215' AND i.gl_account BETWEEN '300000000' AND '899999999'
  AND (i.ledger = 'L1' AND h.doc_status = 'L'
       OR i.ledger = '0L' AND h.ledger_grp IS NULL AND h.doc_type <> 'LV'
          AND coalesce(h.doc_status, '') NOT IN ('L', 'D'))
GROUP BY ALL
