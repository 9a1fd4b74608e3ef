-- Top {k} items by units sold over all landed lines, days {start}..{end}.
WITH {records},
totals AS (
  SELECT ss_item_sk, CAST(SUM(ss_quantity) AS BIGINT) AS quantity FROM sales
  WHERE ss_sold_date_sk BETWEEN {start} AND {end}
    AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
  GROUP BY ss_item_sk
)
SELECT rank, ss_item_sk, quantity FROM (
  SELECT CAST(row_number() OVER (ORDER BY quantity DESC, CAST(ss_item_sk AS VARCHAR)) AS INTEGER)
         AS rank, ss_item_sk, quantity FROM totals) r
WHERE rank <= {k}
ORDER BY rank
