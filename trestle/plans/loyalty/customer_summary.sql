WITH bought AS (
    SELECT s.customer_id, s.order_date, p.product_name, CAST(p.price AS BIGINT) AS price
    FROM purchases AS s
    LEFT JOIN products AS p ON s.product_id = p.product_id
),
profile AS (
    SELECT customer_id,
           CAST(SUM(price) AS BIGINT) AS total_amount,
           COUNT(DISTINCT order_date) AS customer_visits,
           CAST(SUM(CASE WHEN lower(rtrim(product_name)) = 'sushi' THEN price * 20 ELSE price * 10 END) AS BIGINT)
               AS total_points
    FROM bought
    GROUP BY customer_id
),
member_ids AS (SELECT DISTINCT customer_id FROM memberships)
SELECT f.customer_id, f.total_amount, f.customer_visits, f.total_points,
       m.customer_id IS NOT NULL AS is_member
FROM profile AS f
LEFT JOIN member_ids AS m ON f.customer_id = m.customer_id
