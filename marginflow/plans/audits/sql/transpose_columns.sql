SELECT acc_docnum, fisc_year, comp_code, ledger, item_num,
       unnest(['debit_amount', 'credit_amount', 'balance', 'amount_lc']) AS column_name,
       unnest([debit_amount, credit_amount, balance, amount_lc]) AS value
FROM gl_items
