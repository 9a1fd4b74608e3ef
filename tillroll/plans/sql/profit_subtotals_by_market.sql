WITH stores AS (
  SELECT s_store_sk, s_company_id, s_division_id, s_market_id
  FROM store_rows
  WHERE s_store_sk IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY s_store_sk
                             ORDER BY s_company_id NULLS LAST, s_division_id NULLS LAST,
                                      s_market_id NULLS LAST) = 1
), sales AS (
  SELECT s_company_id, s_division_id, s_market_id, ss_store_sk, ss_net_profit,
         CAST(strftime(DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER), '%Y%m')
              AS INTEGER) AS month
  FROM store_sales_rows LEFT JOIN stores ON s_store_sk = ss_store_sk
  WHERE ss_sold_date_sk BETWEEN {start} AND {end}
    AND ss_store_sk IS NOT NULL AND ss_net_profit IS NOT NULL
)
SELECT 5 - bit_count(GROUPING(s_company_id, s_division_id, s_market_id, ss_store_sk, month))
         AS level,
       s_company_id, s_division_id, s_market_id, ss_store_sk, month, SUM(ss_net_profit) AS net_profit
FROM sales
GROUP BY ROLLUP (s_company_id, s_division_id, s_market_id, ss_store_sk, month)
HAVING COUNT(*) > 0
