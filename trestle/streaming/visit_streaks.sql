WITH visits AS (
  SELECT DISTINCT customer_id, order_date FROM purchases WHERE order_date IS NOT NULL
),
gaps AS (
  SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS days_since
  FROM visits
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE days_since > 7) OVER (PARTITION BY customer_id ORDER BY order_date) AS streak
  FROM gaps
)
SELECT customer_id, min(order_date) AS streak_start, max(order_date) AS streak_end, count(*) AS visit_days
FROM numbered
GROUP BY customer_id, streak
