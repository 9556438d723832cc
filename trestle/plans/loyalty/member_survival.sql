WITH joined AS (SELECT customer_id, MIN(join_date) AS start FROM memberships WHERE join_date IS NOT NULL GROUP BY 1),
lasts AS (
    SELECT date_diff('day', start, MAX(order_date)) AS days,
           date_diff('day', MAX(order_date), (SELECT MAX(order_date) FROM purchases)) > 90 AS gone
    FROM purchases JOIN joined USING (customer_id) WHERE order_date >= start GROUP BY customer_id, start
),
lengths AS (SELECT days, COUNT(*) AS followed, COUNT(*) FILTER (gone) AS stopped FROM lasts GROUP BY days),
risks AS (SELECT *, CAST(SUM(followed) OVER (ORDER BY days DESC) AS BIGINT) AS at_risk FROM lengths)
SELECT CAST(days AS INT) AS days_since_joining, at_risk, stopped, followed - stopped AS still_buying,
       PRODUCT(1 - stopped / at_risk) OVER (ORDER BY days) AS survival
FROM risks
