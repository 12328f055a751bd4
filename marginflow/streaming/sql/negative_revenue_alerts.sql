WITH records AS (
  SELECT DISTINCT record_id, customer, fisc_per, loaded_at,
         coalesce(net_share, 0) - coalesce(trade_promo, 0) AS val
  FROM copa_items
  WHERE customer IS NOT NULL
), running AS (
  SELECT *, sum(val) OVER (PARTITION BY customer, fisc_per ORDER BY loaded_at, record_id) AS running_revenue
  FROM records
)
SELECT record_id, customer, fisc_per,
       row_number() OVER (PARTITION BY customer, fisc_per ORDER BY loaded_at, record_id) AS alert_no,
       running_revenue
FROM running
WHERE running_revenue < 0 AND running_revenue - val >= 0
