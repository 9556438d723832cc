SELECT customer_id, COUNT(DISTINCT order_date) AS customer_visits
FROM purchases
GROUP BY customer_id
