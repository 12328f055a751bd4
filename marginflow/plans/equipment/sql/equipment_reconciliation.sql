WITH allocated AS (
  SELECT fisc_per, sum(cdo_cost) AS total_cost, sum(equipment_count) AS total_equipment
  FROM equipment_cost_allocation
  GROUP BY ALL
), booked AS (
  SELECT fisc_per, sum(balance)::DECIMAL(38, 2) AS gl_balance FROM gl_balances WHERE cdo = 'yes' GROUP BY ALL
), listed AS (
  SELECT fisc_per, count(*) AS listed_equipment
  FROM (SELECT DISTINCT * EXCLUDE (fisc_year, loaded_at) FROM cdo_history)
  GROUP BY ALL
)
SELECT *, if(abs(gl_balance - total_cost) < 0.5, 0, gl_balance - total_cost) AS cost_diff,
       if(abs(listed_equipment - total_equipment) < 0.5, 0, listed_equipment - total_equipment) AS count_diff
FROM allocated
JOIN booked USING (fisc_per)
JOIN listed USING (fisc_per)
