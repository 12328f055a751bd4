SELECT r.fisc_per, r.material, s.start_at, s.end_at, s.total_cogs_pc,
       sum(coalesce(r.physical_case_qty, 0)) AS physical_case_qty,
       sum(coalesce(r.physical_case_qty, 0))::DOUBLE * s.total_cogs_pc AS cost_at_version
FROM copa_items r
JOIN fiscal_periods p USING (fisc_per)
JOIN standard_cogs s ON s.material = r.material AND s.fisc_year = p.fisc_year
WHERE greatest(s.start_at, s.end_at) <= p.period_end
GROUP BY r.fisc_per, r.material, s.start_at, s.end_at, s.total_cogs_pc
