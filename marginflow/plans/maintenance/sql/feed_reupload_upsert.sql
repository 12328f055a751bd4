WITH marked AS (
  SELECT f.*, EXISTS (SELECT 1 FROM finance_feeds later
                      WHERE later.source_metadata.file_name = f.source_metadata.file_name
                        AND later.source_metadata.modified_at > f.source_metadata.modified_at) AS gone
  FROM finance_feeds f
)
SELECT feed, fisc_per, count(DISTINCT source_metadata.file_name) FILTER (NOT gone) AS files,
       count(*) FILTER (NOT gone) AS kept_rows, count(*) FILTER (gone) AS superseded_rows,
       coalesce(sum(amount) FILTER (NOT gone), 0) AS kept_amount,
       coalesce(sum(amount) FILTER (gone), 0) AS superseded_amount
FROM marked
GROUP BY ALL
