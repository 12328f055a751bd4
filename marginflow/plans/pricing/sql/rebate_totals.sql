SELECT i.bill_docnum, i.material,
       coalesce(sum(c.condition_val) FILTER (c.condition_type SIMILAR TO 'YRB[01246ACIJKMOPQRS]'), 0)
         AS var_disc_rms,
       coalesce(sum(c.condition_val) FILTER (c.condition_type SIMILAR TO 'YRB[35BLNT]'), 0) AS dmi_rms,
       coalesce(sum(c.condition_val), 0) AS rms_total
FROM billing_conditions c
JOIN billing_items i USING (bill_docnum, bill_itemnum)
WHERE i.posting_status = 'C' AND c.condition_type SIMILAR TO 'YRB[0-6A-CI-T]'
GROUP BY ALL
