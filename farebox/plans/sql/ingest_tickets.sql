SELECT DISTINCT * FROM tickets
WHERE NOT (COALESCE(final_price < 0, FALSE) OR COALESCE(purchase_date > boarding_date, FALSE)
           OR COALESCE(purchase_time > 86399, FALSE) OR COALESCE(boarding_time > 86399, FALSE))
