SELECT 'customers' AS table_name, 'gender' AS column_name, gender AS value, CAST(COUNT(*) AS BIGINT) AS offending_rows
  FROM customers WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F') GROUP BY gender
UNION ALL SELECT 'employees', 'gender', gender, COUNT(*) FROM employees WHERE gender IS NOT NULL AND gender NOT IN ('M', 'F') GROUP BY gender
UNION ALL SELECT 'ticket_changes', 'op', op, COUNT(*) FROM ticket_changes WHERE op IS NOT NULL AND op NOT IN ('I', 'U', 'D') GROUP BY op
