SELECT fisc_per, profit_center,
       coalesce(sum(COLUMNS(
         '^(.*_qty|revenue|net_share|reserve_92|trade_promo|.*_incl|.*_surcharge|cogs_.*)$')), 0) AS "total_\1"
FROM copa_items
GROUP BY ALL
