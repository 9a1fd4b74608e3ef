-- Top {k} stores over all landed lines, days {start}..{end}.
WITH {records},
totals AS (
  SELECT ss_store_sk, CAST(SUM(ss_net_profit) AS DECIMAL(28,2)) AS net_profit FROM sales
  WHERE ss_sold_date_sk BETWEEN {start} AND {end}
    AND ss_store_sk IS NOT NULL AND ss_net_profit IS NOT NULL
  GROUP BY ss_store_sk
)
SELECT rank, ss_store_sk, net_profit FROM (
  SELECT CAST(row_number() OVER (ORDER BY net_profit DESC, CAST(ss_store_sk AS VARCHAR)) AS INTEGER)
         AS rank, ss_store_sk, net_profit FROM totals) r
WHERE rank <= {k}
ORDER BY rank
