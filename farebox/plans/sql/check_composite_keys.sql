WITH pairs AS (
    SELECT 'tickets' AS table_name, trip_id AS first_value, customer_id AS second_value
    FROM (SELECT DISTINCT ticket_id, trip_id, customer_id FROM tickets WHERE customer_id IS NOT NULL)
    UNION ALL SELECT 'conversations', conv_id, turn FROM conversations
    UNION ALL SELECT 'lineitem', l_orderkey, l_linenumber FROM lineitem
)
SELECT table_name, CAST(first_value AS VARCHAR) AS first_value, CAST(second_value AS VARCHAR) AS second_value,
       count(*) AS occurrences
FROM pairs GROUP BY ALL HAVING count(*) > 1
