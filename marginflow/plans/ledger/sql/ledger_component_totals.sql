SELECT h.fisc_per,
       coalesce(sum(i.amount_lc) FILTER (gl.pnlcomponent = 'Other Miscellaneous Revenue'), 0)
         AS misc_revenue,
       coalesce(sum(i.amount_lc) FILTER (gl.pnlcomponent = 'Discounts not used'), 0)
         AS discounts_not_used
FROM gl_items i
JOIN gl_header h USING (acc_docnum, fisc_year, comp_code)
JOIN lookup_sheets gl ON gl.sheet = 'gl' AND gl.code = i.gl_account
WHERE i.ledger = '0L' AND gl.pnlcomponent IN ('Other Miscellaneous Revenue', 'Discounts not used')
GROUP BY ALL
