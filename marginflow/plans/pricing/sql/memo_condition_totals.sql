SELECT i.fisc_per, i.customer,
       coalesce(sum(c.condition_val) FILTER (c.material = '80015898'), 0) AS variable_memo,
       coalesce(sum(c.condition_val) FILTER (c.material = '80026735'), 0) AS pickup_memo,
       coalesce(sum(c.condition_val) FILTER (c.material = '80026736'), 0) AS fixed_memo,
       coalesce(sum(c.condition_val) FILTER (c.material = '80026737'), 0) AS promo_memo,
       variable_memo + pickup_memo + fixed_memo + promo_memo AS total_memo
FROM billing_conditions c
JOIN billing_items i USING (bill_docnum, bill_itemnum)
WHERE c.condition_type = 'YADJ' AND i.posting_status = 'C' AND i.fisc_per >= '2024012'
GROUP BY i.fisc_per, i.customer
