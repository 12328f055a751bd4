WITH sales AS (
  SELECT material, physical_case_qty::DOUBLE AS cases, (net_share - coalesce(trade_promo, 0))::DOUBLE AS paid
  FROM copa_items
  WHERE sales_doc_type = 'ZOR' AND material IS NOT NULL
), points AS (
  SELECT material, ln(cases) AS y, ln(paid / cases) AS x FROM sales WHERE cases > 0 AND paid > 0
)
SELECT material, count(*) AS observations, regr_slope(y, x) AS elasticity,
       regr_intercept(y, x) AS intercept, corr(x, y) ^ 2 AS r_squared
FROM points
GROUP BY material
HAVING count(*) >= 10 AND stddev_pop(x) > 0.001 AND stddev_pop(y) > 0.001
