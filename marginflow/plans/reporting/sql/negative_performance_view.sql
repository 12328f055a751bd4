SELECT l.source, l.line_id, l.fisc_per, l.customer, l.material, l.trade_grp, l.profit_loss_item,
       l.volume, l.amount_lc, l.amount_gc, n.negative_revenue, n.negative_gp, n.negative_fdm,
       n.negative_op, o.customer_name, o.sales_grp, o.channel, m.material_description, m.major_brand,
       m.package, p.period_label, p.period_end
FROM pnl_long l
JOIN negative_customer_performance n ON n.fisc_per = l.fisc_per AND n.customer = l.customer
JOIN fiscal_periods p ON p.fisc_per = l.fisc_per
LEFT JOIN current_outlets o ON o.customer = l.customer
LEFT JOIN current_materials m ON m.material = l.material
