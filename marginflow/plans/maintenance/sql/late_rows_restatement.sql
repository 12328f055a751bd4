WITH marked AS (
  SELECT r.*, coalesce((r.loaded_at AT TIME ZONE 'UTC')::DATE > p.period_end + 5, false) AS late
  FROM copa_items r
  LEFT JOIN fiscal_periods p ON p.fisc_per = r.fisc_per
)
SELECT fisc_per, customer, count(*) FILTER (late) AS late_rows,
       coalesce(sum(physical_case_qty) FILTER (NOT late), 0) AS closed_cases,
       coalesce(sum(physical_case_qty), 0) AS restated_cases,
       coalesce(sum(net_share) FILTER (NOT late), 0) AS closed_net_share,
       coalesce(sum(net_share), 0) AS restated_net_share
FROM marked
GROUP BY ALL
HAVING late_rows > 0
