-- Top {k} items from the landed lines in days {start}..{end}, with report lines.
WITH {records},
totals AS (
  SELECT ss_item_sk AS key, CAST(SUM(ss_quantity) AS BIGINT) AS total FROM sales
  WHERE ss_sold_date_sk BETWEEN {start} AND {end} AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL
  GROUP BY ss_item_sk
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY total DESC, CAST(key AS VARCHAR)) AS rank, NULL AS unused
  FROM totals
)
SELECT CAST(rank AS INTEGER) AS rank, key AS ss_item_sk, total AS quantity,
       'ss_item_sk_' || CAST(key AS VARCHAR) || repeat(' ', greatest(13 - length(CAST(key AS VARCHAR)), 0))
       || '|' || repeat(' ', greatest(9 - length(CAST(key AS VARCHAR)), 0)) || chr(9)
       || CAST(total AS VARCHAR) AS line
FROM ranked WHERE rank <= {k}
ORDER BY rank
