-- Totals of every group over all landed lines, days {start}..{end}.
WITH {records}
SELECT ss_sold_date_sk, CAST(SUM(ss_net_profit) AS DECIMAL(28,2)) AS net_profit
FROM sales
WHERE ss_sold_date_sk BETWEEN {start} AND {end} AND ss_net_profit IS NOT NULL
GROUP BY ss_sold_date_sk
ORDER BY ss_sold_date_sk
