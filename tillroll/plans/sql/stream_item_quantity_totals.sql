-- Totals of every group over all landed lines, days {start}..{end}.
WITH {records}
SELECT ss_item_sk, CAST(SUM(ss_quantity) AS BIGINT) AS quantity
FROM sales
WHERE ss_sold_date_sk BETWEEN {start} AND {end} AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
GROUP BY ss_item_sk
ORDER BY ss_item_sk
