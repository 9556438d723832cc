WITH members AS (
    SELECT DISTINCT customer_id, join_date FROM memberships WHERE join_date IS NOT NULL
),
ranked AS (
    SELECT s.customer_id, p.product_name,
           RANK() OVER (PARTITION BY s.customer_id ORDER BY s.order_date) AS place
    FROM members AS m
    JOIN purchases AS s ON m.customer_id = s.customer_id
    JOIN products AS p ON p.product_id = s.product_id
    WHERE s.order_date >= m.join_date
)
SELECT customer_id, product_name FROM ranked WHERE place = 1
