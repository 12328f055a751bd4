SELECT line_id, fisc_per, corporate_functions, other_subs,
       corporate_functions + other_subs AS support_services
FROM (SELECT *, list_sum([*COLUMNS('^support_')]) AS corporate_functions FROM support_service_detail)
