SELECT * REPLACE (
  coalesce(ss_sold_date_sk, CASE WHEN min(ss_sold_date_sk) OVER receipt = max(ss_sold_date_sk) OVER receipt
                                 THEN min(ss_sold_date_sk) OVER receipt END) AS ss_sold_date_sk,
  coalesce(ss_sold_time_sk, CASE WHEN min(ss_sold_time_sk) OVER receipt = max(ss_sold_time_sk) OVER receipt
                                 THEN min(ss_sold_time_sk) OVER receipt END) AS ss_sold_time_sk,
  coalesce(ss_customer_sk, CASE WHEN min(ss_customer_sk) OVER receipt = max(ss_customer_sk) OVER receipt
                                THEN min(ss_customer_sk) OVER receipt END) AS ss_customer_sk,
  coalesce(ss_store_sk, CASE WHEN min(ss_store_sk) OVER receipt = max(ss_store_sk) OVER receipt
                             THEN min(ss_store_sk) OVER receipt END) AS ss_store_sk,
  coalesce(ss_net_profit, TRY_CAST(ss_net_paid - ss_ext_wholesale_cost AS DECIMAL(7,2))) AS ss_net_profit)
FROM store_sales_rows
WINDOW receipt AS (PARTITION BY ss_ticket_number)
