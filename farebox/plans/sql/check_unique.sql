SELECT 'employees' AS table_name, 'email' AS column_name, email AS value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM employees GROUP BY email HAVING COUNT(*) > 1
UNION ALL SELECT 'customers', 'email', email, COUNT(*) FROM customers GROUP BY email HAVING COUNT(*) > 1
UNION ALL SELECT 'locations', 'name', name, COUNT(*) FROM locations GROUP BY name HAVING COUNT(*) > 1
UNION ALL SELECT 'buses', 'license_plate', license_plate, COUNT(*) FROM buses GROUP BY license_plate HAVING COUNT(*) > 1
