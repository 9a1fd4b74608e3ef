-- Store key and employees of every non-blank landed store line.
SELECT file_name, line_number,
       TRY_CAST(NULLIF(trim(f[1]), '') AS BIGINT) AS s_store_sk,
       TRY_CAST(NULLIF(trim(f[7]), '') AS INTEGER) AS s_number_employees
FROM (SELECT file_name, line_number, string_split(regexp_replace(value, '\r$', ''), '|') AS f
      FROM store_text WHERE regexp_replace(value, '\r$', '') <> '')
