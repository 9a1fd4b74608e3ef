-- The five report fields of every landed record with a day.
WITH {records}
SELECT * FROM sales
