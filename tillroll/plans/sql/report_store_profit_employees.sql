-- First {k} stores by key with nonzero profit from the landed lines, with employees and lines.
WITH {records},
profit AS (
  SELECT ss_store_sk AS store_sk, CAST(SUM(ss_net_profit) AS DECIMAL(28,2)) AS net_profit
  FROM sales
  WHERE ss_sold_date_sk BETWEEN {start} AND {end}
    AND ss_store_sk IS NOT NULL AND ss_net_profit IS NOT NULL
  GROUP BY ss_store_sk
),
emp AS (
  SELECT s_store_sk AS store_sk, CAST(SUM(s_number_employees) AS BIGINT) AS employees
  FROM stores WHERE s_store_sk IS NOT NULL AND s_number_employees IS NOT NULL
  GROUP BY s_store_sk
),
ranked AS (
  SELECT p.store_sk, p.net_profit, COALESCE(e.employees, 0) AS employees,
         row_number() OVER (ORDER BY p.store_sk) AS rank
  FROM profit p LEFT JOIN emp e ON p.store_sk = e.store_sk
  WHERE p.net_profit <> 0
)
SELECT CAST(rank AS INTEGER) AS rank, store_sk, net_profit, employees,
       CAST(store_sk AS VARCHAR) || chr(9) || '|    ' || CAST(net_profit AS VARCHAR) || ' '
       || repeat(' ', greatest(16 - length(CAST(net_profit AS VARCHAR)), 0)) || '|  '
       || CAST(employees AS VARCHAR) AS line
FROM ranked WHERE rank <= {k}
ORDER BY rank
