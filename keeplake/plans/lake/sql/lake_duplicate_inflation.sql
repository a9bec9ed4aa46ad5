SELECT customer_id, count(DISTINCT c.row_no) AS customer_rows,
       count(DISTINCT o.row_no) AS order_rows,
       count(DISTINCT order_id) AS distinct_orders, count(*) AS reported_orders,
       reported_orders - distinct_orders AS surplus
FROM (SELECT customer_id, row_number() OVER () AS row_no FROM lake_customers) c
JOIN (SELECT customer_id, order_id, row_number() OVER () AS row_no FROM lake_orders) o
    USING (customer_id)
WHERE order_id IS NOT NULL
GROUP BY customer_id
HAVING surplus > 0
