SELECT comp_code, h.fisc_per, i.gl_account, count(*) AS postings,
       sum(coalesce(i.debit_amount, 0)) AS debit, sum(coalesce(i.credit_amount, 0)) AS credit,
       sum(coalesce(i.balance, 0)) AS balance
FROM gl_items i
JOIN gl_header h USING (acc_docnum, fisc_year, comp_code)
WHERE i.ledger = '0L' AND h.ledger_grp IS NULL AND coalesce(h.doc_status, '') NOT IN ('L', 'D')
GROUP BY ALL
