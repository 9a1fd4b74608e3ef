-- Employees per store key, repeated keys and rows adding up.
SELECT s_store_sk, CAST(SUM(s_number_employees) AS BIGINT) AS employees
FROM store_rows
WHERE s_store_sk IS NOT NULL AND s_number_employees IS NOT NULL
GROUP BY s_store_sk
ORDER BY s_store_sk
