WITH uploads AS (
  SELECT feed, fisc_per, customer, material, disc_type AS kind,
         if(feed = 'off_invoice', disc_type, NULL) AS off_invoice_kind, -coalesce(amount, 0) AS val
  FROM finance_feeds
  WHERE feed IN ('off_invoice', 'memo')
)
SELECT feed, fisc_per, customer, material,
       sum(if(kind = 'DFR Fixed Discount', val, 0)) AS fixed_disc,
       sum(if(kind = 'DFR Variable Discount', val, 0)) AS variable_disc,
       sum(if(kind = 'DFR Pick-up Discount', val, 0)) AS pickup_disc,
       sum(if(kind = 'DFR Promo', val, 0)) AS promo_disc,
       sum(if(off_invoice_kind = 'DFR Delivery Penalty', val, 0)) AS delivery_penalty,
       sum(if(off_invoice_kind = 'DFR Fallout', val, 0)) AS fallout,
       sum(if(off_invoice_kind = 'DFR DMI', val, 0)) AS dmi,
       sum(if(off_invoice_kind = 'DFR DMI Fallout', val, 0)) AS dmi_fallout,
       fixed_disc + variable_disc + pickup_disc + promo_disc + delivery_penalty + fallout + dmi
         + dmi_fallout AS typed_total,
       sum(val) AS all_total
FROM uploads
GROUP BY feed, fisc_per, customer, material
