WITH groups AS (
  SELECT t.*, count(l.line_id) AS n
  FROM invoice_condition_totals t
  LEFT JOIN line_sums l
    ON t.bill_docnum = l.ref_docnum AND t.fisc_per = l.fisc_per AND t.customer = l.customer
   AND t.material = l.material AND t.plant = l.plant AND t.profit_center = l.profit_center
   AND t.sales_docnum = l.sales_docnum AND (l.fisc_per < '2024004' OR t.sales_itemnum = l.sales_itemnum)
  GROUP BY ALL
)
SELECT fisc_per, ['unmatched', 'once', 'repeated'][least(n, 2) + 1] AS outcome,
       count(*) AS condition_groups, sum(n)::BIGINT AS matched_lines,
       sum(fixed_disc_oninv + variable_disc_oninv + pickup_disc_oninv) AS billed_discount,
       sum(n * (fixed_disc_oninv + variable_disc_oninv + pickup_disc_oninv)) AS discount_on_lines
FROM groups
GROUP BY ALL
