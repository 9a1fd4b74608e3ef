-- Top {k} items by units sold in days {start}..{end}; ties by key text.
SELECT rank, ss_item_sk, quantity FROM (
  SELECT CAST(row_number() OVER (ORDER BY quantity DESC, CAST(ss_item_sk AS VARCHAR)) AS INTEGER) AS rank,
         ss_item_sk, quantity
  FROM (SELECT ss_item_sk, CAST(SUM(ss_quantity) AS BIGINT) AS quantity
        FROM store_sales_rows
        WHERE ss_sold_date_sk BETWEEN {start} AND {end}
          AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
        GROUP BY ss_item_sk) t
) r WHERE rank <= {k}
ORDER BY rank
