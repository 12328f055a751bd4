WITH sold AS (
  SELECT fisc_per, material, sum(coalesce(physical_case_qty, 0)) AS q,
         sum(coalesce(net_share, 0)) - sum(coalesce(trade_promo, 0)) AS r
  FROM copa_items
  WHERE material_type = 'ZFER' AND material IS NOT NULL
  GROUP BY ALL
  HAVING q > 0
), pairs AS (
  SELECT now.fisc_per, now.material, now.q AS q1, now.r AS r1, was.q AS q0, was.r AS r0,
         sum(now.q) OVER period AS all1, sum(was.q) OVER period AS all0
  FROM sold now
  JOIN sold was ON was.material = now.material AND was.fisc_per::INTEGER = now.fisc_per::INTEGER - 1000
  WINDOW period AS (PARTITION BY now.fisc_per)
)
SELECT fisc_per, material, r0 AS prior_revenue, r1 AS revenue,
       r0 * (all1 - all0)::DOUBLE / all0 AS volume_effect,
       (q1 * all0 - q0 * all1)::DOUBLE * r0 / (q0 * all0) AS mix_effect,
       (r1 * q0 - r0 * q1)::DOUBLE / q0 AS price_effect
FROM pairs
