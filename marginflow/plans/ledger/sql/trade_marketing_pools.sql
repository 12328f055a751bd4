WITH marketing AS (
  SELECT b.fisc_per, pc.bus_type_ext,
         sum(if(gl_account <> '894502201' AND profit_center <> 'PH12150121'
                AND cost_center <> '1215038109', balance, 0))::DECIMAL(38, 2) AS expense,
         sum(if(gl_account = '894502201' AND profit_center = 'PH12150121'
                AND cost_center = '1215038109', balance, 0)) AS booked_curve
  FROM gl_balances b
  LEFT JOIN lookup_sheets pc ON pc.sheet = 'pc' AND pc.code = b.profit_center
  WHERE b.fs_items = 'Direct Marketing Expenses'
  GROUP BY ALL
), periods AS (
  SELECT fisc_per, sum(booked_curve) AS whole_curve,
         sum(expense) FILTER (bus_type_ext <> 'xx') AS assigned
  FROM marketing
  GROUP BY ALL
)
SELECT fisc_per, bus_type_ext, expense,
       if(bus_type_ext = 'xx', 0, coalesce(expense::DOUBLE / nullif(assigned, 0), 0)) AS mix_cost,
       mix_cost * whole_curve AS curve
FROM marketing
JOIN periods USING (fisc_per)
WHERE bus_type_ext IS NOT NULL
