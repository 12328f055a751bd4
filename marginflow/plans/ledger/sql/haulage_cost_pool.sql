WITH postings AS (
  SELECT h.fisc_per, coalesce(i.balance, 0) AS amount,
         if(regexp_full_match(i.gl_account, '[0-9]+'), try_cast(i.gl_account AS HUGEINT), NULL) AS account,
         try_cast(regexp_extract(i.profit_center, '^PH1215A([0-9]{3})$', 1) AS INTEGER) AS depot,
         i.comp_code = '1215' AND i.gl_account IN ('710306230', '845201220', '880103130') AS hired,
         h.comp_code = '1215' AND i.func_area = 'B32' AND account BETWEEN 800000000 AND 900000000
           AND account NOT IN (845201200, 845201201, 875108241, 875108242, 875108243, 880103130)
           AND (i.profit_center = 'PH12150121' OR depot IN (73, 157, 158)
                OR depot BETWEEN 82 AND 149 AND depot NOT IN (90, 100, 135, 136, 140, 141)) AS own
  FROM gl_items i
  JOIN gl_header h USING (acc_docnum, fisc_year)
  WHERE i.ledger = '0L'
)
SELECT fisc_per,
       sum(amount) FILTER (hired) AS haulage_balance,
       sum(amount) FILTER (own) AS t1_opex_balance,
       haulage_balance + t1_opex_balance AS total_costs
FROM postings
GROUP BY fisc_per
HAVING total_costs IS NOT NULL
