WITH sorted AS (
  SELECT b.fisc_per, pc.bus_type_ext, b.balance,
         CASE WHEN gl_account <> '894502201' AND profit_center <> 'PH12150121'
                   AND cost_center <> '1215038109' THEN 'pool'
              WHEN gl_account = '894502201' AND profit_center = 'PH12150121'
                   AND cost_center = '1215038109' THEN 'curve'
              ELSE 'excluded' END AS kind
  FROM gl_balances b
  LEFT JOIN lookup_sheets pc ON pc.sheet = 'pc' AND pc.code = b.profit_center
  WHERE b.fs_items = 'Direct Marketing Expenses'
), booked AS (
  SELECT fisc_per, kind, if(kind = 'pool', bus_type_ext, NULL) AS bus_type_ext,
         coalesce(sum(balance), 0)::DECIMAL(38, 2) AS ledger_amount
  FROM sorted
  GROUP BY ALL
), shares AS (
  SELECT fisc_per, h.bus_type_ext, fsum(v.line_vol_mix * h.mix_gtmt_mktg_uc) AS of_type,
         fsum(v.line_vol_mix * h.mix_total_mktg_uc) AS of_period
  FROM line_volumes v
  JOIN vol_mix_sales_hierarchy h USING (fisc_per, customer, material)
  GROUP BY ALL
), compared AS (
  SELECT *, coalesce(CASE
    WHEN kind = 'curve'
      THEN (SELECT fsum(tme_curve) FROM trade_marketing_allocation a WHERE a.fisc_per = b.fisc_per)
    WHEN bus_type_ext = 'xx'
      THEN ledger_amount * (SELECT fsum(of_period) FROM shares s WHERE s.fisc_per = b.fisc_per)
    ELSE ledger_amount * (SELECT of_type FROM shares s
                          WHERE s.fisc_per = b.fisc_per AND s.bus_type_ext = b.bus_type_ext)
    END, 0) AS allocated
  FROM booked b
)
SELECT *, if(abs(ledger_amount - allocated) < 1, 0, ledger_amount - allocated) AS difference,
       difference = 0 AS balanced
FROM compared
