WITH budget AS (
  SELECT fisc_per, sales_grp, sum(mix_total_mktg_uc) AS share FROM budget_volume_mix GROUP BY ALL
), borne AS (
  SELECT line_id, fisc_per, support_function AS service,
         coalesce(line_vol_mix * mix_salesgrp_mktg_uc * share * amount, 0) AS part
  FROM line_volumes
  LEFT JOIN vol_mix_sales_hierarchy USING (fisc_per, customer, material)
  LEFT JOIN budget USING (fisc_per, sales_grp)
  LEFT JOIN support_service_pools USING (fisc_per)
)
SELECT line_id, fisc_per,
       sum(if(service = 'Technology', part, 0)) AS support_technology,
       sum(if(service = 'People', part, 0)) AS support_people,
       sum(if(service = 'Finance', part, 0)) AS support_finance,
       sum(if(service = 'Legal', part, 0)) AS support_legal,
       sum(if(service = 'Corporate & Regulatory Affairs', part, 0)) AS support_corporate_affairs,
       sum(if(service = 'General Management', part, 0)) AS support_general_management,
       sum(if(service = 'Strategic Planning', part, 0)) AS support_strategic_planning,
       sum(if(service = 'Special Admin', part, 0)) AS support_special_admin,
       sum(if(service = 'Other Subs', part, 0)) AS other_subs
FROM borne
GROUP BY ALL
