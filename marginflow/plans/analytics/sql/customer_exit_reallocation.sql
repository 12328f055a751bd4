WITH RECURSIVE pools AS (
  SELECT left(fisc_per, 4)::INTEGER AS fisc_year, sum(tme + selling_expenses + cold_drink_operations) AS pool
  FROM line_fact
  GROUP BY ALL
), customers AS (
  SELECT left(fisc_per, 4)::INTEGER AS fisc_year, customer, sum(fdm_after_curve) AS margin,
         sum(mktg_vol_uc) AS volume_uc
  FROM line_fact
  WHERE customer IS NOT NULL
  GROUP BY ALL
  HAVING volume_uc > 0.001
), waves AS (
  SELECT fisc_year, customer, margin, volume_uc, pool, 1 AS wave,
         pool / sum(volume_uc) OVER (PARTITION BY fisc_year) AS rate
  FROM customers
  JOIN pools USING (fisc_year)
  UNION ALL
  SELECT fisc_year, customer, margin, volume_uc, pool, wave + 1,
         pool / sum(volume_uc) OVER (PARTITION BY fisc_year)
  FROM (SELECT *, bool_or(margin < rate * volume_uc) OVER (PARTITION BY fisc_year) AS some_left FROM waves)
  WHERE some_left AND margin >= rate * volume_uc
)
SELECT fisc_year, customer, margin, volume_uc, if(margin < rate * volume_uc, wave, NULL) AS exit_round,
       rate AS final_rate
FROM waves
QUALIFY wave = max(wave) OVER (PARTITION BY fisc_year, customer)
