WITH days AS (
  SELECT r.posting_date, m.major_brand, count(*) AS records, sum(coalesce(r.physical_case_qty, 0)) AS cases,
         sum(coalesce(r.net_share, 0)) - sum(coalesce(r.trade_promo, 0)) AS net_revenue
  FROM (SELECT DISTINCT * FROM copa_items WHERE material_type = 'ZFER') r
  LEFT JOIN current_materials m ON m.material = r.material
  GROUP BY ALL
)
SELECT *, cases::DOUBLE / nullif(sum(cases) OVER (PARTITION BY posting_date), 0) AS mix_day
FROM days
