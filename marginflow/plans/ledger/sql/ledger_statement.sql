WITH lines AS (
  SELECT fisc_per, fs_items, sum(debit) AS debit, sum(credit) AS credit, sum(balance) AS balance
  FROM gl_balances
  GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY fisc_per, fs_items) AS position, *,
       sum(balance) OVER (PARTITION BY fs_items, left(fisc_per, 4) ORDER BY fisc_per) AS balance_ytd
FROM lines
