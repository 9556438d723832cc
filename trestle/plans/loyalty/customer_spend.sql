SELECT s.customer_id, CAST(SUM(p.price) AS BIGINT) AS total_amount
FROM purchases AS s
JOIN products AS p ON s.product_id = p.product_id
GROUP BY s.customer_id
