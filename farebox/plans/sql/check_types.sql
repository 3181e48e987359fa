SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS key_value, 'first_name' AS column_name, 'too_long' AS problem FROM customers WHERE length(first_name) > 50
UNION SELECT 'customers', CAST(customer_id AS VARCHAR), 'last_name', 'too_long' FROM customers WHERE length(last_name) > 50
UNION SELECT 'customers', CAST(customer_id AS VARCHAR), 'email', 'too_long' FROM customers WHERE length(email) > 100
UNION SELECT 'employees', CAST(employee_id AS VARCHAR), 'first_name', 'too_long' FROM employees WHERE length(first_name) > 50
UNION SELECT 'employees', CAST(employee_id AS VARCHAR), 'last_name', 'too_long' FROM employees WHERE length(last_name) > 50
UNION SELECT 'employees', CAST(employee_id AS VARCHAR), 'email', 'too_long' FROM employees WHERE length(email) > 100
UNION SELECT 'buses', CAST(bus_id AS VARCHAR), 'license_plate', 'too_long' FROM buses WHERE length(license_plate) > 20
UNION SELECT 'buses', CAST(bus_id AS VARCHAR), 'model', 'too_long' FROM buses WHERE length(model) > 100
UNION SELECT 'locations', CAST(location_id AS VARCHAR), 'name', 'too_long' FROM locations WHERE length(name) > 100
UNION SELECT 'tickets', CAST(ticket_id AS VARCHAR), 'purchase_time', 'out_of_range' FROM tickets WHERE purchase_time NOT BETWEEN 0 AND 86399
UNION SELECT 'tickets', CAST(ticket_id AS VARCHAR), 'boarding_time', 'out_of_range' FROM tickets WHERE boarding_time NOT BETWEEN 0 AND 86399
UNION SELECT 'trips', CAST(trip_id AS VARCHAR), 'start_time_actual', 'out_of_range' FROM trips WHERE start_time_actual NOT BETWEEN 0 AND 86399
UNION SELECT 'routes', CAST(route_id AS VARCHAR), 'scheduled_start_time', 'out_of_range' FROM routes WHERE scheduled_start_time NOT BETWEEN 0 AND 86399
UNION SELECT 'routes', CAST(route_id AS VARCHAR), 'scheduled_end_time', 'out_of_range' FROM routes WHERE scheduled_end_time NOT BETWEEN 0 AND 86399
