WITH baskets AS (
  SELECT DISTINCT ss_ticket_number AS receipt, ss_item_sk AS item
  FROM store_sales_rows
  WHERE ss_sold_date_sk BETWEEN {start} AND {end} AND ss_item_sk IS NOT NULL
), items AS (
  SELECT item, count(*) AS receipts FROM baskets GROUP BY item
), pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS receipts
  FROM baskets a JOIN baskets b ON a.receipt = b.receipt AND a.item < b.item
  GROUP BY a.item, b.item
), ranked AS (
  SELECT row_number() OVER (ORDER BY receipts DESC, CAST(item_a AS VARCHAR),
                                     CAST(item_b AS VARCHAR)) AS rank, *
  FROM pairs
)
SELECT r.rank, r.item_a, r.item_b, r.receipts, a.receipts AS receipts_a, b.receipts AS receipts_b
FROM ranked r JOIN items a ON a.item = r.item_a JOIN items b ON b.item = r.item_b
WHERE r.rank <= {k}
