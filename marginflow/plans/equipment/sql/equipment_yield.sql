WITH placed AS (
  SELECT fisc_per, ship_to, count(DISTINCT equipment) AS machines
  FROM cdo_history
  WHERE status_group_1 = 'In Trade' AND ship_to IS NOT NULL
  GROUP BY ALL
), yields AS (
  SELECT p.fisc_per, p.ship_to, p.machines, coalesce(sum(r.physical_case_qty), 0) AS cases
  FROM placed p
  LEFT JOIN copa_items r ON r.fisc_per = p.fisc_per AND r.ship_to = p.ship_to AND r.material_type = 'ZFER'
  GROUP BY ALL
), runs AS (
  SELECT *, count(*) FILTER (cases > 0) OVER (PARTITION BY ship_to ORDER BY fisc_per) AS run FROM yields
)
SELECT fisc_per, ship_to, machines, cases, cases::DOUBLE / machines AS cases_per_machine,
       count(*) FILTER (cases <= 0) OVER (PARTITION BY ship_to, run ORDER BY fisc_per) AS idle_run
FROM runs
