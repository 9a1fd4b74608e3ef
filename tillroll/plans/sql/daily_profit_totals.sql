-- Net profit of every day in {start}..{end} with a sale.
SELECT ss_sold_date_sk, CAST(SUM(ss_net_profit) AS DECIMAL(28,2)) AS net_profit
FROM store_sales_rows
WHERE ss_sold_date_sk BETWEEN {start} AND {end} AND ss_net_profit IS NOT NULL
GROUP BY ss_sold_date_sk
ORDER BY ss_sold_date_sk
