WITH held AS (
    SELECT DISTINCT order_id, product_name FROM order_lines JOIN products USING (product_id)
), single AS (
    SELECT product_name, COUNT(*) AS orders FROM held GROUP BY product_name
), pairs AS (
    SELECT a.product_name, b.product_name AS other_product, COUNT(*) AS orders_together
    FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_name <> b.product_name
    GROUP BY 1, 2
), orders AS (
    SELECT COUNT(DISTINCT order_id) AS n FROM held
)
SELECT p.product_name, p.other_product, p.orders_together,
       p.orders_together / n AS support,
       p.orders_together / a.orders AS confidence,
       (p.orders_together / a.orders) / (b.orders / n) AS lift
FROM pairs p
JOIN single a ON a.product_name = p.product_name
JOIN single b ON b.product_name = p.other_product
CROSS JOIN orders
