SELECT customer_id, first_name, CAST(length(rtrim(first_name)) AS INTEGER) AS name_length
FROM customers WHERE length(rtrim(first_name)) > 20
