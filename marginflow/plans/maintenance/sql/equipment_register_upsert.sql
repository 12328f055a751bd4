SELECT equipment, fisc_per, min(fisc_per) OVER (PARTITION BY equipment) AS first_period,
       object_type_group, status_group_1, ship_to, cost_center
FROM cdo_history
QUALIFY row_number() OVER (
  PARTITION BY equipment
  ORDER BY fisc_per DESC, loaded_at DESC, ship_to DESC NULLS LAST, cost_center DESC NULLS LAST,
           status_group_1 DESC NULLS LAST, object_type_group DESC NULLS LAST) = 1
