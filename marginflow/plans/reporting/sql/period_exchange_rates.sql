SELECT p.fisc_per, max(x.exchange_rate) AS exchange_rate
FROM fiscal_periods p
JOIN lookup_sheets x ON x.valid_date = p.period_start
WHERE x.sheet = 'fx' AND x.from_currency = 'PHP' AND x.to_currency = 'EUR' AND x.exchange_rate_type = 'EURX'
GROUP BY ALL
