-- The report lines of every served request, rendered as the report jobs render them.
WITH served AS (
{served}
),
texts AS (
  SELECT *, CAST(key AS VARCHAR) AS kt, CAST(net_profit AS VARCHAR) AS p,
         CAST(CAST(net_profit AS DOUBLE) AS VARCHAR) AS ds,
         CASE WHEN net_profit < 0 THEN '-' ELSE '' END AS sgn,
         split_part(ltrim(CAST(CAST(net_profit AS DOUBLE) AS VARCHAR), '-'), '.', 1) AS ip,
         rtrim(replace(ltrim(CAST(CAST(net_profit AS DOUBLE) AS VARCHAR), '-'), '.', ''), '0') AS dg
  FROM served
),
money AS (
  SELECT *, CASE WHEN abs(net_profit) >= 10000000
                 THEN sgn || substr(dg, 1, 1) || '.' || CASE WHEN length(dg) > 1 THEN substr(dg, 2) ELSE '0' END
                      || 'E' || CAST(length(ip) - 1 AS VARCHAR)
                 ELSE ds END AS mt
  FROM texts
)
SELECT request_id, report, rank,
  CASE report
    WHEN 'store_profit_employees' THEN
      kt || chr(9) || '|    ' || p || ' ' || repeat(' ', greatest(16 - length(p), 0)) || '|  '
      || CAST(employees AS VARCHAR)
    WHEN 'top_items_by_quantity' THEN
      'ss_item_sk_' || kt || repeat(' ', greatest(13 - length(kt), 0)) || '|'
      || repeat(' ', greatest(9 - length(kt), 0)) || chr(9) || CAST(quantity AS VARCHAR)
    WHEN 'top_stores_by_profit' THEN
      'ss_store_sk_' || kt || repeat(' ', greatest(11 - length(kt), 0)) || '|'
      || repeat(' ', greatest(9 - length(kt), 0)) || chr(9) || mt
    ELSE
      'ss_sold_date_sk_' || kt || repeat(' ', greatest(11 - length(kt), 0)) || '|'
      || repeat(' ', greatest(9 - length(kt), 0)) || chr(9) || mt
  END AS line
FROM money
ORDER BY request_id, rank
