WITH cells AS (
  SELECT fisc_per, customer, material, fsum(COLUMNS(* EXCLUDE (fisc_per, customer, material)))
  FROM gross_to_net_rows
  GROUP BY fisc_per, customer, material
)
SELECT fisc_per, customer, material, base_price_excl_excise, excise_from_copa, revenue_adj, base_price,
       base_price_adj, ipp_discount, base_price_adj + ipp_discount AS base_price_adj_w_ipp, gross_revenue,
       gross_revenue * 1.12 AS gross_wholesale_price, fixed_disc_oninv, variable_disc_oninv,
       pickup_disc_oninv, promo_disc_oninv, total_disc_oninv, dfr_fixed_disc, dfr_variable_disc,
       dfr_pickup_disc, dfr_promo_disc, dfr_del_pen_disc, dfr_fallout, dfr_dmi, dfr_dmi_fallout,
       dfr_from_rms, dfr_ctm, dfr_sales_curve, dfr_memos,
       total_discounts - total_disc_oninv AS total_disc_offinv, total_discounts,
       gross_revenue - total_discounts AS nsr_after_curve, ipp_equip_rental, ipp_freight_charge
FROM cells
