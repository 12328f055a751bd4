SELECT b.fisc_per, b.cost_center, b.profit_center,
       if(b.cost_center IS NULL, if(pc.unit = 'VENDING', 'Vending', 'Not Vending'), cc.cdo_class)
         AS object_type_group,
       sum(b.balance)::DECIMAL(38, 2) AS cdo_cost
FROM gl_balances b
LEFT JOIN lookup_sheets cc ON cc.sheet = 'cc' AND cc.code = b.cost_center
LEFT JOIN lookup_sheets pc ON pc.sheet = 'pc' AND pc.code = b.profit_center
WHERE b.cdo = 'yes'
GROUP BY ALL
