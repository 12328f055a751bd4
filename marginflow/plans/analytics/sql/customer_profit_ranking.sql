WITH customers AS (
  SELECT left(fisc_per, 4)::INTEGER AS fisc_year, customer,
         sum(revenue_after_curve) AS revenue_after_curve, sum(operating_profit) AS operating_profit
  FROM line_fact
  WHERE customer IS NOT NULL
  GROUP BY ALL
)
SELECT *, row_number() OVER ranking AS profit_rank, sum(operating_profit) OVER ranking AS cumulative_profit,
       profit_rank / count(*) OVER (PARTITION BY fisc_year) AS customer_share
FROM customers
WINDOW ranking AS (PARTITION BY fisc_year ORDER BY round(operating_profit, 2) DESC, customer)
