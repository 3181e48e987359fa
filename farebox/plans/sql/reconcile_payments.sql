WITH sold AS (SELECT DISTINCT ticket_id, final_price FROM tickets),
money AS (
    SELECT ticket_id, CASE WHEN lower(trim(status)) = 'completed' THEN amount END AS paid, NULL AS refunded FROM payments
    UNION ALL
    SELECT ticket_id, NULL, CASE WHEN lower(trim(status)) = 'processed' THEN amount END FROM refunds
),
totals AS (
    SELECT ticket_id, coalesce(sum(paid), 0) AS paid, coalesce(sum(refunded), 0) AS refunded
    FROM money WHERE ticket_id IS NOT NULL GROUP BY ticket_id
)
SELECT m.ticket_id, s.final_price, m.paid, m.refunded,
       CASE WHEN s.ticket_id IS NULL THEN 'unknown ticket'
            WHEN s.final_price IS NULL THEN 'no price'
            WHEN m.refunded > m.paid THEN 'over-refunded'
            WHEN m.paid < s.final_price THEN 'underpaid'
            WHEN m.paid > s.final_price THEN 'overpaid'
            ELSE 'settled' END AS finding
FROM totals m LEFT JOIN sold s ON s.ticket_id = m.ticket_id
