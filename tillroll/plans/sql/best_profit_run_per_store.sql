WITH days AS (
  SELECT ss_store_sk, ss_sold_date_sk AS day, SUM(ss_net_profit) AS profit
  FROM store_sales_rows
  WHERE ss_sold_date_sk BETWEEN {start} AND {end}
    AND ss_store_sk IS NOT NULL AND ss_net_profit IS NOT NULL
  GROUP BY ALL
), running AS (
  SELECT *, SUM(profit) OVER (PARTITION BY ss_store_sk ORDER BY day) AS until FROM days
), runs AS (
  SELECT a.ss_store_sk, a.day AS first_day, b.day AS last_day,
         b.until - a.until + a.profit AS net_profit
  FROM running a JOIN running b ON a.ss_store_sk = b.ss_store_sk AND a.day <= b.day
)
SELECT ss_store_sk, first_day, last_day, net_profit
FROM runs
QUALIFY row_number() OVER (PARTITION BY ss_store_sk
                           ORDER BY net_profit DESC, first_day, last_day) = 1
