-- Shared CTEs: every record of the landed sales lines, split into a 1-based list
-- of fields, with the day typed.  Lines lose a final CR; records split on runs
-- of spaces or tabs.
records AS (
  SELECT rec, string_split(rec, '|') AS f
  FROM (SELECT unnest(regexp_split_to_array(regexp_replace(value, '\r$', ''), '[ \t]+')) AS rec
        FROM store_sales_text)
  WHERE rec <> ''
),
sales AS (
  SELECT TRY_CAST(NULLIF(f[1], '') AS INTEGER) AS ss_sold_date_sk,
         TRY_CAST(NULLIF(f[3], '') AS BIGINT) AS ss_item_sk,
         TRY_CAST(NULLIF(f[8], '') AS BIGINT) AS ss_store_sk,
         TRY_CAST(NULLIF(f[11], '') AS INTEGER) AS ss_quantity,
         TRY_CAST(NULLIF(f[23], '') AS DECIMAL(18,2)) AS ss_net_profit
  FROM records WHERE f[1] <> ''
),
stores AS (
  SELECT TRY_CAST(NULLIF(trim(f[1]), '') AS BIGINT) AS s_store_sk,
         TRY_CAST(NULLIF(trim(f[7]), '') AS INTEGER) AS s_number_employees
  FROM (SELECT string_split(regexp_replace(value, '\r$', ''), '|') AS f FROM store_text
        WHERE regexp_replace(value, '\r$', '') <> '')
)
