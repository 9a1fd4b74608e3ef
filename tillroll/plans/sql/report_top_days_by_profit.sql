-- Top {k} days from the landed lines in days {start}..{end}, with report lines.
WITH {records},
totals AS (
  SELECT ss_sold_date_sk AS key, CAST(SUM(ss_net_profit) AS DECIMAL(28,2)) AS total FROM sales
  WHERE ss_sold_date_sk BETWEEN {start} AND {end} AND ss_net_profit IS NOT NULL
  GROUP BY ss_sold_date_sk
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY total DESC, CAST(key AS VARCHAR)) AS rank, CAST(CAST(total AS DOUBLE) AS VARCHAR) AS ds, CASE WHEN total < 0 THEN '-' ELSE '' END AS sgn, split_part(ltrim(CAST(CAST(total AS DOUBLE) AS VARCHAR), '-'), '.', 1) AS ip, rtrim(replace(ltrim(CAST(CAST(total AS DOUBLE) AS VARCHAR), '-'), '.', ''), '0') AS dg
  FROM totals
)
SELECT CAST(rank AS INTEGER) AS rank, key AS ss_sold_date_sk, total AS net_profit,
       'ss_sold_date_sk_' || CAST(key AS VARCHAR) || repeat(' ', greatest(11 - length(CAST(key AS VARCHAR)), 0))
       || '|' || repeat(' ', greatest(9 - length(CAST(key AS VARCHAR)), 0)) || chr(9)
       || CASE WHEN abs(total) >= 10000000 THEN sgn || substr(dg, 1, 1) || '.' || CASE WHEN length(dg) > 1 THEN substr(dg, 2) ELSE '0' END || 'E' || CAST(length(ip) - 1 AS VARCHAR) ELSE ds END AS line
FROM ranked WHERE rank <= {k}
ORDER BY rank
