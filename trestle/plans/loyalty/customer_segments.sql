WITH seen AS (
    SELECT customer_id, MAX(order_date) AS last_visit, COUNT(DISTINCT order_date) AS customer_visits
    FROM purchases GROUP BY customer_id HAVING MAX(order_date) IS NOT NULL
),
money AS (SELECT customer_id, SUM(price) AS total FROM purchases JOIN products USING (product_id) GROUP BY customer_id),
profiles AS (
    SELECT seen.*, CAST(COALESCE(money.total, 0) AS BIGINT) AS total_amount, COUNT(*) OVER () AS n
    FROM seen LEFT JOIN money USING (customer_id)
)
SELECT customer_id, last_visit, customer_visits, total_amount,
       CAST(1 + 5 * (RANK() OVER (ORDER BY last_visit) - 1) // n AS INT) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY customer_visits) - 1) // n AS INT) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY total_amount) - 1) // n AS INT) AS monetary_score
FROM profiles
