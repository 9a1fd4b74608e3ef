-- Every store with a sale in days {start}..{end} or with employees, either side 0 when missing.
SELECT COALESCE(p.store_sk, e.store_sk) AS store_sk,
       COALESCE(p.net_profit, CAST(0 AS DECIMAL(28,2))) AS net_profit,
       COALESCE(e.employees, 0) AS employees
FROM (SELECT ss_store_sk AS store_sk, CAST(SUM(ss_net_profit) AS DECIMAL(28,2)) AS net_profit
      FROM store_sales_rows
      WHERE ss_sold_date_sk BETWEEN {start} AND {end}
        AND ss_store_sk IS NOT NULL AND ss_net_profit IS NOT NULL
      GROUP BY ss_store_sk) p
FULL OUTER JOIN (SELECT s_store_sk AS store_sk, CAST(SUM(s_number_employees) AS BIGINT) AS employees
                 FROM store_rows
                 WHERE s_store_sk IS NOT NULL AND s_number_employees IS NOT NULL
                 GROUP BY s_store_sk) e ON p.store_sk = e.store_sk
ORDER BY store_sk
