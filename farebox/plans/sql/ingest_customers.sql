WITH rep AS (SELECT email FROM customers GROUP BY email HAVING COUNT(*) > 1)
SELECT * FROM customers
WHERE COALESCE(gender IN ('M', 'F'), TRUE)
  AND COALESCE(birth_date < registration_date, TRUE)
  AND COALESCE(length(rtrim(first_name)) > 0, TRUE)
  AND email NOT IN (SELECT email FROM rep)
