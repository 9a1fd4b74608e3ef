-- Every distinct valid request served from the typed tables by brute force:
-- each request joined with all sales in its range.
WITH req AS (
  SELECT DISTINCT request_id, lower(trim(report)) AS report, k,
         start_date_sk AS s, end_date_sk AS e
  FROM report_requests
  WHERE lower(trim(report)) IN ('top_stores_by_profit', 'top_items_by_quantity',
                                'top_days_by_profit', 'store_profit_employees')
    AND k IS NOT NULL AND k > 0 AND start_date_sk <= end_date_sk
),
emp AS (
  SELECT s_store_sk AS key, CAST(SUM(s_number_employees) AS BIGINT) AS employees
  FROM store_rows WHERE s_store_sk IS NOT NULL AND s_number_employees IS NOT NULL
  GROUP BY s_store_sk
),
totals AS (
  SELECT r.request_id, r.report, r.k, CAST(ss_store_sk AS BIGINT) AS key,
         CAST(SUM(ss_net_profit) AS DECIMAL(28,2)) AS net_profit, CAST(NULL AS BIGINT) AS quantity
  FROM req r JOIN store_sales_rows s ON s.ss_sold_date_sk BETWEEN r.s AND r.e
  WHERE r.report IN ('top_stores_by_profit', 'store_profit_employees')
    AND ss_store_sk IS NOT NULL AND ss_net_profit IS NOT NULL
  GROUP BY r.request_id, r.report, r.k, ss_store_sk
  UNION ALL
  SELECT r.request_id, r.report, r.k, CAST(ss_item_sk AS BIGINT),
         CAST(NULL AS DECIMAL(28,2)), CAST(SUM(ss_quantity) AS BIGINT)
  FROM req r JOIN store_sales_rows s ON s.ss_sold_date_sk BETWEEN r.s AND r.e
  WHERE r.report = 'top_items_by_quantity' AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
  GROUP BY r.request_id, r.report, r.k, ss_item_sk
  UNION ALL
  SELECT r.request_id, r.report, r.k, CAST(ss_sold_date_sk AS BIGINT),
         CAST(SUM(ss_net_profit) AS DECIMAL(28,2)), CAST(NULL AS BIGINT)
  FROM req r JOIN store_sales_rows s ON s.ss_sold_date_sk BETWEEN r.s AND r.e
  WHERE r.report = 'top_days_by_profit' AND ss_net_profit IS NOT NULL
  GROUP BY r.request_id, r.report, r.k, ss_sold_date_sk
),
ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY request_id
           ORDER BY CASE WHEN report = 'store_profit_employees' THEN key END ASC,
                    CASE WHEN report = 'top_items_by_quantity' THEN CAST(quantity AS DECIMAL(28,2))
                         ELSE net_profit END DESC,
                    CAST(key AS VARCHAR)) AS rank
  FROM totals
  WHERE report <> 'store_profit_employees' OR net_profit <> 0
)
SELECT request_id, report, CAST(rank AS INTEGER) AS rank, key, net_profit, quantity,
       CASE WHEN report = 'store_profit_employees' THEN COALESCE(emp.employees, 0) END AS employees
FROM ranked LEFT JOIN emp USING (key)
WHERE rank <= k
ORDER BY request_id, rank
