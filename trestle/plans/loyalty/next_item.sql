WITH items AS (
    SELECT customer_id, product_name,
           ROW_NUMBER() OVER places AS place, COUNT(*) OVER (PARTITION BY customer_id) AS places,
           LAG(product_name, 1) OVER places AS one, LAG(product_name, 2) OVER places AS two, LAG(product_name, 3) OVER places AS three
    FROM (SELECT DISTINCT * FROM order_lines WHERE customer_id IS NOT NULL) JOIN products USING (product_id)
    WINDOW places AS (PARTITION BY customer_id ORDER BY order_date, order_id, line_no, product_id)
),
before AS (
    SELECT product_name, UNNEST([[], [one], [two, one], [three, two, one]][: LEAST(place, 4)]) AS run FROM items
),
counts AS (SELECT run, product_name, COUNT(*) AS n FROM before GROUP BY ALL),
known AS (
    SELECT run, SUM(n) AS total, MAX(n) AS most, MIN(product_name) FILTER (n = top) AS best
    FROM (SELECT *, MAX(n) OVER (PARTITION BY run) AS top FROM counts) GROUP BY run HAVING SUM(n) >= 20 OR LEN(run) = 0
),
asked AS (
    SELECT customer_id, UNNEST([[], [product_name], [one, product_name], [two, one, product_name]][: LEAST(place, 3) + 1]) AS run
    FROM items WHERE place = places
)
SELECT customer_id, CAST(LEN(run) AS INT) AS context_items, best AS product_name, most / total AS probability
FROM asked JOIN known USING (run)
QUALIFY ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY LEN(run) DESC) = 1
