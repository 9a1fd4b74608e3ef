WITH sales AS (
  SELECT row_number() OVER () AS sale, ss_store_sk, ss_net_profit,
         DATE '1970-01-01' + CAST(ss_sold_date_sk - 2440588 AS INTEGER) AS day
  FROM store_sales_rows
  WHERE ss_sold_date_sk BETWEEN {start} AND {end}
    AND ss_store_sk IS NOT NULL AND ss_net_profit IS NOT NULL
), versions AS (
  SELECT s_store_id, s_store_sk, s_rec_start_date, s_rec_end_date,
         COALESCE(SUM(s_number_employees), 0) AS employees
  FROM store_rows WHERE s_store_sk IS NOT NULL GROUP BY ALL
), candidates AS (
  SELECT DISTINCT n.s_store_sk AS named, v.*
  FROM versions n JOIN versions v ON v.s_store_id = n.s_store_id
), chosen AS (
  SELECT sales.*, c.* EXCLUDE (named)
  FROM sales LEFT JOIN candidates c
    ON c.named = sales.ss_store_sk
   AND COALESCE(c.s_rec_start_date <= sales.day, TRUE)
   AND COALESCE(c.s_rec_end_date >= sales.day, TRUE)
  QUALIFY row_number() OVER (
    PARTITION BY sale
    ORDER BY c.s_store_sk = sales.ss_store_sk DESC, c.s_rec_start_date DESC NULLS LAST,
             c.s_rec_end_date DESC NULLS FIRST, c.s_store_sk DESC, c.s_store_id DESC) = 1
)
SELECT s_store_id, COALESCE(s_store_sk, ss_store_sk) AS s_store_sk, s_rec_start_date,
       s_rec_end_date, SUM(ss_net_profit) AS net_profit, employees
FROM chosen
GROUP BY s_store_id, COALESCE(s_store_sk, ss_store_sk), s_rec_start_date, s_rec_end_date, employees
