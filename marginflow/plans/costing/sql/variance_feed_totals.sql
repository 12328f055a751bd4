SELECT fisc_per, component,
       coalesce(sum(amount) FILTER (feed = 'ppv'), 0) AS total_ppv,
       coalesce(sum(amount) FILTER (feed = 'uv'), 0) AS total_uv,
       coalesce(sum(amount) FILTER (feed = 'srmv'), 0) AS total_srmv,
       coalesce(sum(amount) FILTER (feed IN ('absorption', 'tolling')), 0) AS total_abs
FROM finance_feeds
WHERE feed IN ('ppv', 'uv', 'srmv', 'absorption', 'tolling')
GROUP BY ALL
