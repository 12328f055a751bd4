WITH filled AS (
  UNPIVOT (
    SELECT 'copa_items' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM copa_items
    UNION ALL BY NAME
    SELECT 'billing_items' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM billing_items
    UNION ALL BY NAME
    SELECT 'billing_conditions' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM billing_conditions
    UNION ALL BY NAME
    SELECT 'gl_header' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM gl_header
    UNION ALL BY NAME
    SELECT 'gl_items' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM gl_items
  ) ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE with_value
)
SELECT table_name, column_name, row_count, row_count - with_value AS null_count,
       null_count / nullif(row_count, 0) AS null_share
FROM filled
