SELECT p.fisc_per, f.customer, sum(f.revenue_after_curve) AS revenue_after_curve,
       sum(f.gross_revenue) AS gross_profit, sum(f.fdm_after_curve) AS fdm_after_curve,
       sum(f.operating_profit) AS operating_profit
FROM fiscal_periods p
JOIN line_fact f ON f.fisc_per BETWEEN left(p.fisc_per, 4) || '001' AND p.fisc_per
WHERE p.fisc_per BETWEEN (SELECT min(fisc_per) FROM copa_items) AND (SELECT max(fisc_per) FROM copa_items)
GROUP BY ALL
