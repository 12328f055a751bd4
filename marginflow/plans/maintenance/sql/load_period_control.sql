WITH loads AS (
  SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS run_date, fisc_per, fisc_year FROM copa_items
), dated AS (
  SELECT *,
         (SELECT min(p.fisc_per) FROM fiscal_periods p
          WHERE run_date BETWEEN p.period_start AND p.period_end) AS current_period,
         (SELECT min(p.fisc_per) FROM fiscal_periods p
          WHERE run_date - 30 BETWEEN p.period_start AND p.period_end) AS lagged_period
  FROM loads
)
SELECT run_date, current_period, lagged_period, left(current_period, 4) || '001' AS ytd_start,
       count(*) AS loaded_rows, count(*) FILTER (fisc_per < current_period) AS late_rows,
       min(fisc_per) AS restate_from, count(DISTINCT fisc_year) AS years_touched
FROM dated
GROUP BY run_date, current_period, lagged_period
