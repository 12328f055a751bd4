WITH texts (column_name, raw_text) AS (
  SELECT 'customer_name', customer_name FROM current_outlets
  UNION ALL
  SELECT 'item_text', item_text FROM gl_items
)
SELECT column_name, raw_text, trim(replace(raw_text, chr(8203), ''), ' ') AS clean_text,
       clean_text <> raw_text AS changed, count(*) AS row_count
FROM texts
WHERE raw_text IS NOT NULL
GROUP BY column_name, raw_text
