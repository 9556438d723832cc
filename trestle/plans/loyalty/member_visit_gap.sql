WITH members AS (
    SELECT DISTINCT customer_id, join_date FROM memberships WHERE join_date IS NOT NULL
)
SELECT m.customer_id, m.join_date,
       MIN(s.order_date) AS first_member_visit,
       CAST(MIN(s.order_date) - m.join_date AS INTEGER) AS days_to_first_visit
FROM members AS m
JOIN purchases AS s ON m.customer_id = s.customer_id
WHERE s.order_date >= m.join_date
GROUP BY m.customer_id, m.join_date
