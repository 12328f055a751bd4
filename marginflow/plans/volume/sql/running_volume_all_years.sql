WITH periods AS (
  SELECT material, fisc_per, sum(coalesce(physical_case_qty, 0)) AS period_vol_pc
  FROM copa_items
  WHERE material IN (SELECT material FROM current_materials WHERE material_type = 'ZFER')
    AND material NOT IN ('109580', '101209', '101210', '109800')
  GROUP BY ALL
)
SELECT p.material, p.fisc_per, p.period_vol_pc,
       sum(e.period_vol_pc) FILTER (left(e.fisc_per, 4) = left(p.fisc_per, 4)) AS ytd_vol_pc,
       sum(e.period_vol_pc) AS cumulative_vol_pc
FROM periods p
JOIN periods e ON e.material = p.material AND e.fisc_per <= p.fisc_per
GROUP BY p.material, p.fisc_per, p.period_vol_pc
