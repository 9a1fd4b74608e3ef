WITH sales AS (
  SELECT ss_customer_sk, ss_net_profit,
         date_trunc('month', DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER)) AS month
  FROM store_sales_rows
  WHERE ss_sold_date_sk BETWEEN {start} AND {end} AND ss_customer_sk IS NOT NULL
), dated AS (
  SELECT *, min(month) OVER (PARTITION BY ss_customer_sk) AS first FROM sales
)
SELECT CAST(strftime(first, '%Y%m') AS INTEGER) AS cohort,
       date_diff('month', first, month) AS months_later,
       count(DISTINCT ss_customer_sk) AS customers,
       coalesce(sum(ss_net_profit), 0) AS net_profit
FROM dated
GROUP BY first, month
