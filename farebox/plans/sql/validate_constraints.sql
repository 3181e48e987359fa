WITH t AS (SELECT DISTINCT * FROM tickets),
dup_emp AS (SELECT email FROM employees GROUP BY email HAVING COUNT(*) > 1),
dup_cus AS (SELECT email FROM customers GROUP BY email HAVING COUNT(*) > 1),
dup_loc AS (SELECT name FROM locations GROUP BY name HAVING COUNT(*) > 1),
dup_bus AS (SELECT license_plate FROM buses GROUP BY license_plate HAVING COUNT(*) > 1)
SELECT 'employees' AS table_name, 'gender_mf' AS rule, CAST((SELECT COUNT(*) FROM employees WHERE NOT (gender IN ('M', 'F'))) AS BIGINT) AS violations
UNION ALL SELECT 'employees', 'born_before_hired', (SELECT COUNT(*) FROM employees WHERE NOT (birth_date < hire_date))
UNION ALL SELECT 'employees', 'phone_length', (SELECT COUNT(*) FROM employees WHERE NOT (length(phone1) >= 10 OR length(phone2) >= 10))
UNION ALL SELECT 'employees', 'email_unique', (SELECT COUNT(*) FROM employees WHERE email IN (SELECT email FROM dup_emp))
UNION ALL SELECT 'customers', 'gender_mf', (SELECT COUNT(*) FROM customers WHERE NOT (gender IN ('M', 'F')))
UNION ALL SELECT 'customers', 'born_before_registered', (SELECT COUNT(*) FROM customers WHERE NOT (birth_date < registration_date))
UNION ALL SELECT 'customers', 'first_name_not_empty', (SELECT COUNT(*) FROM customers WHERE NOT (length(rtrim(first_name)) > 0))
UNION ALL SELECT 'customers', 'email_unique', (SELECT COUNT(*) FROM customers WHERE email IN (SELECT email FROM dup_cus))
UNION ALL SELECT 'tickets', 'price_nonnegative', (SELECT COUNT(*) FROM t WHERE NOT (final_price >= 0))
UNION ALL SELECT 'tickets', 'purchase_before_boarding', (SELECT COUNT(*) FROM t WHERE NOT (purchase_date <= boarding_date))
UNION ALL SELECT 'tickets', 'purchase_time_valid', (SELECT COUNT(*) FROM t WHERE NOT (purchase_time <= 86399))
UNION ALL SELECT 'tickets', 'boarding_time_valid', (SELECT COUNT(*) FROM t WHERE NOT (boarding_time <= 86399))
UNION ALL SELECT 'locations', 'name_not_empty', (SELECT COUNT(*) FROM locations WHERE NOT (length(rtrim(name)) > 0))
UNION ALL SELECT 'locations', 'name_unique', (SELECT COUNT(*) FROM locations WHERE name IN (SELECT name FROM dup_loc))
UNION ALL SELECT 'locations', 'location_type_known', (SELECT COUNT(*) FROM locations WHERE NOT (location_type_id BETWEEN 1 AND 5))
UNION ALL SELECT 'trips', 'year_2016_2017', (SELECT COUNT(*) FROM trips WHERE NOT (year(date) IN (2016, 2017)))
UNION ALL SELECT 'trips', 'bus_present', (SELECT COUNT(*) FROM trips WHERE bus_id IS NULL)
UNION ALL SELECT 'trips', 'route_present', (SELECT COUNT(*) FROM trips WHERE route_id IS NULL)
UNION ALL SELECT 'routes', 'start_before_end', (SELECT COUNT(*) FROM routes WHERE NOT (scheduled_start_time < scheduled_end_time))
UNION ALL SELECT 'routes', 'weekday_present', (SELECT COUNT(*) FROM routes WHERE weekday_id IS NULL)
UNION ALL SELECT 'routes', 'origin_not_destination', (SELECT COUNT(*) FROM routes WHERE NOT (city_state_id_origin <> city_state_id_destination))
UNION ALL SELECT 'buses', 'capacity_positive', (SELECT COUNT(*) FROM buses WHERE NOT (capacity > 0))
UNION ALL SELECT 'buses', 'plate_unique', (SELECT COUNT(*) FROM buses WHERE license_plate IN (SELECT license_plate FROM dup_bus))
