WITH live AS (
  SELECT i.fisc_per, i.customer, i.bill_docnum, i.sales_docnum,
         if(i.fisc_per < '2024004', NULL, i.sales_itemnum) AS sales_itemnum, i.plant,
         c.material, c.profit_center, c.condition_type AS kind, coalesce(c.condition_val, 0) AS val
  FROM billing_conditions c
  JOIN billing_items i USING (bill_docnum, bill_itemnum)
  WHERE i.posting_status = 'C' AND coalesce(i.reversed, i.canceled) IS NULL
    AND c.condition_type IN ('YLP2', 'YIC2', 'YIC4', 'YPA2', 'YDIF', 'ZA01', 'YLP9')
)
SELECT * EXCLUDE (kind, val),
       sum(if(kind = 'YLP2', val, 0))::DOUBLE / 1.12 AS base_price_adj,
       sum(if(kind IN ('YIC2', 'YIC4', 'YPA2'), val, 0))::DOUBLE / 1.12 + sum(if(kind = 'YDIF', val, 0))
         AS fixed_disc_oninv,
       sum(if(kind = 'ZA01', val, 0))::DOUBLE / 1.12 AS variable_disc_oninv,
       sum(if(kind = 'YLP9', val, 0))::DOUBLE / 1.12 AS pickup_disc_oninv
FROM live
GROUP BY ALL
