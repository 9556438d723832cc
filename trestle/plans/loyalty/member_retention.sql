WITH members AS (
    SELECT customer_id, MIN(join_date) AS joined
    FROM memberships
    WHERE join_date IS NOT NULL
    GROUP BY customer_id
), groups AS (
    SELECT DATE_TRUNC('month', joined) AS join_month, COUNT(*) AS members
    FROM members
    GROUP BY 1
), active AS (
    SELECT DATE_TRUNC('month', joined) AS join_month,
           DATE_DIFF('month', joined, order_date) AS months_since,
           COUNT(DISTINCT customer_id) AS active_members
    FROM purchases JOIN members USING (customer_id)
    WHERE order_date >= joined
    GROUP BY 1, 2
)
SELECT CAST(join_month AS DATE) AS join_month, CAST(months_since AS INT) AS months_since,
       members, active_members, active_members / members AS retention
FROM active JOIN groups USING (join_month)
