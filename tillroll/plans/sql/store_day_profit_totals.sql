-- Net profit per store and day over the whole sales table.
SELECT ss_store_sk, ss_sold_date_sk, CAST(SUM(ss_net_profit) AS DECIMAL(28,2)) AS net_profit
FROM store_sales_rows
WHERE ss_store_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND ss_net_profit IS NOT NULL
GROUP BY ss_store_sk, ss_sold_date_sk
ORDER BY ss_store_sk, ss_sold_date_sk
