SELECT p.fisc_per, s.material, s.fisc_year, s.start_at, s.end_at, coalesce(COLUMNS('^conv_|_pc$'), 0)
FROM fiscal_periods p
JOIN standard_cogs s
  ON s.fisc_year = p.fisc_year AND p.period_end BETWEEN s.start_at AND coalesce(s.end_at, p.period_end)
QUALIFY s.start_at = max(s.start_at) OVER (PARTITION BY p.fisc_per, s.material)
