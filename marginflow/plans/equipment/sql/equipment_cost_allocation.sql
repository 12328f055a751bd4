WITH idle_coolers AS (
  SELECT p.*, cc.sales_grp, cc.sales_grp_desc
  FROM equipment_piece_counts p
  LEFT JOIN lookup_sheets cc ON cc.sheet = 'cc' AND cc.code = p.cost_center
  WHERE p.object_type_group = 'Not Vending' AND p.status_group_1 = 'Not In Trade'
), borne AS (
  SELECT fisc_per, ship_to AS customer, object_type_group, status_group_1, equipment_count::DOUBLE AS pieces
  FROM equipment_piece_counts
  WHERE status_group_1 = 'In Trade'
  UNION ALL
  SELECT fisc_per, 'OD', object_type_group, status_group_1, equipment_count
  FROM equipment_piece_counts
  WHERE object_type_group = 'Vending' AND status_group_1 = 'Not In Trade'
  UNION ALL
  SELECT fisc_per, sales_grp, object_type_group, status_group_1, equipment_count
  FROM idle_coolers
  WHERE sales_grp <> 'xx'
  UNION ALL
  SELECT c.fisc_per, b.sales_grp, c.object_type_group, c.status_group_1,
         c.equipment_count * b.mix_total_mktg_uc
  FROM idle_coolers c
  JOIN budget_volume_mix b ON b.fisc_per = c.fisc_per AND b.mix_total_mktg_uc IS NOT NULL
  WHERE c.sales_grp IS NULL OR c.sales_grp = 'xx' AND c.sales_grp_desc SIMILAR TO 'L[123] Allocation'
)
SELECT fisc_per, customer, object_type_group, status_group_1, sum(pieces) AS equipment_count,
       sum(pieces * unit_rate) AS cdo_cost
FROM borne
JOIN equipment_unit_rates USING (fisc_per, object_type_group)
GROUP BY ALL
