WITH counted AS (
    SELECT s.customer_id, p.product_name, COUNT(s.order_date) AS times
    FROM purchases AS s
    JOIN products AS p ON s.product_id = p.product_id
    GROUP BY s.customer_id, p.product_name
)
SELECT customer_id, product_name
FROM (
    SELECT customer_id, product_name,
           RANK() OVER (PARTITION BY customer_id ORDER BY times DESC) AS place
    FROM counted
) AS ranked
WHERE place = 1
