WITH t AS (SELECT DISTINCT * FROM tickets),
c AS (SELECT customer_id, CAST(date_trunc('quarter', registration_date) AS DATE) AS cohort_quarter FROM customers),
s AS (SELECT cohort_quarter, COUNT(*) AS cohort_size FROM c GROUP BY 1),
a AS (SELECT c.cohort_quarter, CAST(date_trunc('quarter', t.purchase_date) AS DATE) AS activity_quarter,
             COUNT(DISTINCT t.customer_id) AS active_customers
      FROM t JOIN c ON t.customer_id = c.customer_id GROUP BY 1, 2)
SELECT a.cohort_quarter, a.activity_quarter, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(a.active_customers AS BIGINT) AS active_customers,
       CAST(a.active_customers AS DOUBLE) / s.cohort_size AS retention
FROM a JOIN s ON a.cohort_quarter = s.cohort_quarter
