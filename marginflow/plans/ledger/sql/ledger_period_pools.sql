SELECT fisc_per,
       sum(if(gl_account IN ('408107000', '408107200'), balance, 0))::DECIMAL(38, 2) AS ctm,
       sum(if(gl_account = '405801210' AND profit_center = 'PH12150121', balance, 0))::DECIMAL(38, 2)
         AS sales_curve,
       sum(if(gl_account BETWEEN '305400000' AND '305499999', balance, 0))::DECIMAL(38, 2)
         AS other_revenue,
       sum(if(fs_items = 'Transport', balance, 0))::DECIMAL(38, 2) AS delivery_pool,
       sum(if(fs_items LIKE 'Logistic Operating%', balance, 0))::DECIMAL(38, 2) AS warehouse_pool
FROM gl_balances
GROUP BY ALL
