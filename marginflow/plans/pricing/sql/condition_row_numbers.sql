SELECT bill_docnum, bill_itemnum, condition_type,
       row_number() OVER (PARTITION BY bill_docnum, bill_itemnum, condition_type
                          ORDER BY loaded_at, condition_val NULLS FIRST, material NULLS FIRST,
                                   profit_center NULLS FIRST) AS row_num,
       condition_val, material, profit_center, loaded_at
FROM billing_conditions
