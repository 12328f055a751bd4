SELECT fisc_per, object_type_group, status_group_1, ship_to, cost_center,
       count(DISTINCT equipment) AS equipment_count
FROM cdo_history
GROUP BY ALL
