SELECT fisc_per, customer, material, -sum(coalesce(amount, 0)) AS ipp_discount
FROM finance_feeds
WHERE feed = 'ipp'
GROUP BY ALL
