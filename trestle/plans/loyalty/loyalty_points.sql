SELECT s.customer_id,
       CAST(SUM(CAST(p.price AS BIGINT)
                * CASE WHEN lower(rtrim(p.product_name)) = 'sushi' THEN 20 ELSE 10 END) AS BIGINT) AS total_points
FROM purchases AS s
JOIN products AS p ON p.product_id = s.product_id
GROUP BY s.customer_id
