WITH documents AS (
  SELECT acc_docnum, fisc_year, comp_code, h.fisc_per, count(i.item_num) AS item_rows,
         count(i.item_num) - count(DISTINCT i.item_num || ' ' || i.ledger) AS copied_rows,
         coalesce(sum(i.balance), 0) AS imbalance
  FROM gl_header h
  FULL JOIN gl_items i USING (acc_docnum, fisc_year, comp_code)
  GROUP BY ALL
)
SELECT acc_docnum, fisc_year, comp_code, fisc_per,
       CASE WHEN fisc_per IS NULL THEN 'no_header' WHEN item_rows = 0 THEN 'no_items'
            WHEN copied_rows > 0 THEN 'copied_items' WHEN imbalance <> 0 THEN 'unbalanced' END AS problem,
       item_rows, copied_rows, imbalance
FROM documents
WHERE problem IS NOT NULL
