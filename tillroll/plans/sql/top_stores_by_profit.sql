-- Top {k} stores by exact net profit in days {start}..{end}; ties by key text.
SELECT rank, ss_store_sk, net_profit FROM (
  SELECT CAST(row_number() OVER (ORDER BY net_profit DESC, CAST(ss_store_sk AS VARCHAR)) AS INTEGER) AS rank,
         ss_store_sk, net_profit
  FROM (SELECT ss_store_sk, CAST(SUM(ss_net_profit) AS DECIMAL(28,2)) AS net_profit
        FROM store_sales_rows
        WHERE ss_sold_date_sk BETWEEN {start} AND {end}
          AND ss_store_sk IS NOT NULL AND ss_net_profit IS NOT NULL
        GROUP BY ss_store_sk) t
) r WHERE rank <= {k}
ORDER BY rank
