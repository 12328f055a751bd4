SELECT min(record_id) AS line_id, fisc_per, posting_date, customer, ship_to, material, material_type,
       plant, profit_center, ref_docnum, sales_docnum, sales_itemnum, sales_doc_type,
       sum(if(material IN ('101209', '101210', '109800'), 0, coalesce(physical_case_qty, 0))) AS cases,
       coalesce(sum(net_share), 0) AS net, coalesce(sum(reserve_92), 0) AS excise,
       coalesce(sum(trade_promo), 0) AS promotion,
       coalesce(sum(other_surcharge), 0) AS ipp_equip_rental,
       coalesce(sum(fuel_surcharge), 0) AS ipp_freight_charge,
       ipp_equip_rental + ipp_freight_charge AS surcharges,
       sum(cogs_conctr_licensed) AS licensed_concentrate, sum(cogs_conctr_other) AS other_concentrate
FROM copa_items
WHERE material_type <> 'ZEMP' AND material <> '109580'
GROUP BY fisc_per, posting_date, customer, ship_to, material, material_type, plant, profit_center,
         ref_docnum, sales_docnum, sales_itemnum, sales_doc_type
