SELECT customer_id, order_date, product_name
FROM (
    SELECT s.customer_id, s.order_date, p.product_name,
           ROW_NUMBER() OVER (PARTITION BY s.customer_id ORDER BY s.order_date, p.product_name) AS pick
    FROM purchases AS s
    JOIN products AS p ON s.product_id = p.product_id
    WHERE s.order_date IS NOT NULL
) AS ranked
WHERE pick = 1
