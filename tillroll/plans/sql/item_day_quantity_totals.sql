-- Units sold per item and day over all days.
SELECT ss_item_sk, ss_sold_date_sk, CAST(SUM(ss_quantity) AS BIGINT) AS quantity
FROM store_sales_rows
WHERE ss_item_sk IS NOT NULL AND ss_sold_date_sk IS NOT NULL AND ss_quantity IS NOT NULL
GROUP BY ss_item_sk, ss_sold_date_sk
