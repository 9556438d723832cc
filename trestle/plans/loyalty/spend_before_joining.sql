WITH members AS (
    SELECT DISTINCT customer_id, join_date FROM memberships WHERE join_date IS NOT NULL
)
SELECT s.customer_id,
       COUNT(p.product_name) AS total_items,
       CAST(SUM(p.price) AS BIGINT) AS amount_spent
FROM members AS m
JOIN purchases AS s ON m.customer_id = s.customer_id
JOIN products AS p ON p.product_id = s.product_id
WHERE s.order_date < m.join_date
GROUP BY s.customer_id
