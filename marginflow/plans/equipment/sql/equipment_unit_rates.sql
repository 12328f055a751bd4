WITH costs AS (
  SELECT fisc_per, object_type_group, sum(cdo_cost) AS cost FROM equipment_cost_pools GROUP BY ALL
), counts AS (
  SELECT fisc_per, object_type_group, sum(equipment_count) AS pieces FROM equipment_piece_counts GROUP BY ALL
)
SELECT fisc_per, object_type_group, coalesce(cost, 0) AS cdo_cost,
       coalesce(pieces, 0)::BIGINT AS equipment_count, coalesce(cost, 0)::DOUBLE / pieces AS unit_rate
FROM costs
FULL JOIN counts USING (fisc_per, object_type_group)
WHERE object_type_group IN ('Vending', 'Not Vending')
