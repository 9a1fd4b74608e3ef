-- Top {k} days by exact net profit within days {start}..{end}; ties by key text.
SELECT rank, ss_sold_date_sk, net_profit FROM (
  SELECT CAST(row_number() OVER (ORDER BY net_profit DESC, CAST(ss_sold_date_sk AS VARCHAR)) AS INTEGER) AS rank,
         ss_sold_date_sk, net_profit
  FROM (SELECT ss_sold_date_sk, CAST(SUM(ss_net_profit) AS DECIMAL(28,2)) AS net_profit
        FROM store_sales_rows
        WHERE ss_sold_date_sk BETWEEN {start} AND {end} AND ss_net_profit IS NOT NULL
        GROUP BY ss_sold_date_sk) t
) r WHERE rank <= {k}
ORDER BY rank
