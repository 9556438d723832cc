SELECT p.product_name, COUNT(p.product_name) AS orders
FROM purchases AS s
JOIN products AS p ON s.product_id = p.product_id
GROUP BY p.product_name
ORDER BY orders DESC, p.product_name
LIMIT 1
