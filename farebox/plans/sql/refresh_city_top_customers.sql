WITH counts AS (
    SELECT customer_id, city_state_id,
           (SELECT count(DISTINCT ticket_id) FROM tickets t WHERE t.customer_id = c.customer_id) AS tickets_before,
           (SELECT count(*) FROM ({merged}) m WHERE m.customer_id = c.customer_id) AS tickets_after
    FROM customers c
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY city_state_id ORDER BY tickets_before DESC, customer_id) AS b,
           row_number() OVER (PARTITION BY city_state_id ORDER BY tickets_after DESC, customer_id) AS a
    FROM counts
), placed AS (
    SELECT *, CASE WHEN b <= 10 AND tickets_before > 0 THEN b END AS rank_before,
           CASE WHEN a <= 10 AND tickets_after > 0 THEN a END AS rank_after
    FROM ranked
)
SELECT city_state_id, customer_id, tickets_before, tickets_after, rank_before, rank_after
FROM placed WHERE rank_before IS NOT NULL OR rank_after IS NOT NULL
