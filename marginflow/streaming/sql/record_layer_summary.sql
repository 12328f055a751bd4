WITH records AS (
  SELECT record_id, fisc_per, physical_case_qty, net_share,
         customer IS NOT NULL AND material IS NOT NULL AS usable, count(*) AS copies
  FROM copa_items
  GROUP BY ALL
)
SELECT fisc_per, sum(copies)::BIGINT AS raw_rows, count(*) FILTER (usable) AS clean_rows,
       count(*) FILTER (NOT usable) AS quarantined_rows,
       coalesce(sum(physical_case_qty) FILTER (usable), 0) AS physical_case_qty,
       coalesce(sum(net_share) FILTER (usable), 0) AS net_share
FROM records
GROUP BY ALL
