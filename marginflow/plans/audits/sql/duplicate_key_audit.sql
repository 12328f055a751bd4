WITH per_upload AS (
  SELECT fisc_per, customer, material, bill_docnum, profit_center,
         source_metadata.file_name AS file_name, source_metadata.modified_at AS modified_at,
         count(*) AS copies, sum(coalesce(amount, 0)) AS amount
  FROM finance_feeds
  WHERE feed = 'ipp'
  GROUP BY ALL
)
SELECT fisc_per, customer, material, bill_docnum, profit_center, sum(copies)::BIGINT AS row_count,
       count(*) AS upload_count, min(file_name) AS first_file, sum(amount) AS amount
FROM per_upload
GROUP BY ALL
HAVING row_count > 1
