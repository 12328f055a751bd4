SELECT fisc_per, major_brand, coalesce(sum(amount), 0) AS adjustment
FROM finance_feeds
WHERE feed = 'brand_adj'
GROUP BY ALL
