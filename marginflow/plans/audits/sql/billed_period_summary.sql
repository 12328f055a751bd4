SELECT fisc_per, period_label, count(*) AS records,
       count(*) FILTER (material_type = 'ZEMP') AS records_of_empties,
       sum(coalesce(physical_case_qty, 0)) AS physical_case_qty, sum(coalesce(net_share, 0)) AS net_share
FROM copa_items
LEFT JOIN fiscal_periods USING (fisc_per)
GROUP BY ALL
