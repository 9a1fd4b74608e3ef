-- Units sold of every item with a sale in days {start}..{end}.
SELECT ss_item_sk, CAST(SUM(ss_quantity) AS BIGINT) AS quantity
FROM store_sales_rows
WHERE ss_sold_date_sk BETWEEN {start} AND {end}
  AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
GROUP BY ss_item_sk
ORDER BY ss_item_sk
