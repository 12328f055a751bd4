WITH marked AS (
  SELECT c.*, coalesce(abs(epoch_us(i.loaded_at) - epoch_us(c.loaded_at)) <= 86400000000, false) AS hit
  FROM billing_conditions c
  LEFT JOIN billing_items i ON i.bill_docnum = c.bill_docnum AND i.bill_itemnum = c.bill_itemnum
)
SELECT (loaded_at AT TIME ZONE 'UTC')::DATE AS load_date, condition_type,
       count(*) FILTER (hit) AS matched_rows, count(*) FILTER (NOT hit) AS unmatched_rows,
       coalesce(sum(condition_val) FILTER (hit), 0) AS matched_value,
       coalesce(sum(condition_val) FILTER (NOT hit), 0) AS unmatched_value
FROM marked
GROUP BY ALL
