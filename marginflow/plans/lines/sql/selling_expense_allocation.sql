WITH received AS (
  SELECT h.fisc_per, h.customer, h.material,
         sum(p.sell_exp * CASE
           WHEN p.sales_grp IS DISTINCT FROM 'xx' THEN if(p.sales_grp = h.sales_grp, mix_salesgrp_mktg_uc, 0)
           WHEN p.trade_grp IS DISTINCT FROM 'xx' THEN if(p.trade_grp = h.trade_grp, mix_tradegrp_mktg_uc, 0)
           WHEN p.bus_type_ext IS DISTINCT FROM 'xx'
             THEN if(p.bus_type_ext = h.bus_type_ext, mix_gtmt_mktg_uc, 0)
           ELSE mix_total_mktg_uc END) AS amount
  FROM vol_mix_sales_hierarchy h
  JOIN selling_expense_pools p ON p.fisc_per = h.fisc_per
  GROUP BY ALL
)
SELECT line_id, fisc_per, line_vol_mix * coalesce(amount, 0) AS selling_expenses
FROM line_volumes
LEFT JOIN received USING (fisc_per, customer, material)
