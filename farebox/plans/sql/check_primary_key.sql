SELECT 'tickets' AS table_name, CAST(ticket_id AS VARCHAR) AS key_value, CAST(COUNT(*) AS BIGINT) AS occurrences FROM tickets GROUP BY ticket_id HAVING ticket_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'ticket_changes', CAST(change_id AS VARCHAR), COUNT(*) FROM ticket_changes GROUP BY change_id HAVING change_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'trips', CAST(trip_id AS VARCHAR), COUNT(*) FROM trips GROUP BY trip_id HAVING trip_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'routes', CAST(route_id AS VARCHAR), COUNT(*) FROM routes GROUP BY route_id HAVING route_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'buses', CAST(bus_id AS VARCHAR), COUNT(*) FROM buses GROUP BY bus_id HAVING bus_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'customers', CAST(customer_id AS VARCHAR), COUNT(*) FROM customers GROUP BY customer_id HAVING customer_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'employees', CAST(employee_id AS VARCHAR), COUNT(*) FROM employees GROUP BY employee_id HAVING employee_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'locations', CAST(location_id AS VARCHAR), COUNT(*) FROM locations GROUP BY location_id HAVING location_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'discounts', CAST(discount_id AS VARCHAR), COUNT(*) FROM discounts GROUP BY discount_id HAVING discount_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'weekdays', CAST(weekday_id AS VARCHAR), COUNT(*) FROM weekdays GROUP BY weekday_id HAVING weekday_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'cabin_types', CAST(cabin_type_id AS VARCHAR), COUNT(*) FROM cabin_types GROUP BY cabin_type_id HAVING cabin_type_id IS NULL OR COUNT(*) > 1
UNION ALL SELECT 'cities_states', CAST(city_state_id AS VARCHAR), COUNT(*) FROM cities_states GROUP BY city_state_id HAVING city_state_id IS NULL OR COUNT(*) > 1
