SELECT v.line_id, v.fisc_per, g.gross_revenue, g.total_disc_oninv,
       v.line_vol_mix * coalesce(m.fixed_memo, 0) AS dfr_fixed_disc,
       v.line_vol_mix * coalesce(m.variable_memo, 0) + coalesce(r.var_disc_rms, 0) AS dfr_variable_disc,
       v.line_vol_mix * coalesce(m.pickup_memo, 0) AS dfr_pickup_disc,
       v.line_vol_mix * coalesce(m.promo_memo, 0) AS dfr_promo_disc,
       coalesce(r.rms_total, 0)::DOUBLE AS dfr_from_rms,
       coalesce(-r.dmi_rms, 0)::DOUBLE AS dfr_dmi,
       dfr_fixed_disc + dfr_variable_disc + dfr_pickup_disc + dfr_promo_disc + dfr_dmi - dfr_from_rms
         AS total_disc_offinv,
       g.total_disc_oninv + total_disc_offinv AS total_discounts,
       g.gross_revenue - total_discounts AS nsr_after_curve,
       s.surcharges::DOUBLE AS other_rev_cust
FROM line_volumes v
JOIN line_sums s ON s.line_id = v.line_id
JOIN line_gross_revenue g ON g.line_id = v.line_id
LEFT JOIN memo_condition_totals m ON m.fisc_per = v.fisc_per AND m.customer = v.customer
LEFT JOIN rebate_totals r ON r.bill_docnum = v.ref_docnum AND r.material = v.material
