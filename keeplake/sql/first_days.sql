-- uses: registered_orders
SELECT customer_id, registered, count(*) AS orders, count(*) FILTER (cancelled) AS cancels,
       count(DISTINCT product) AS products,
       date_diff('second', min(created_at), max(created_at)) AS span,
       customer_id IN (SELECT customer_id FROM registered_orders
                       WHERE age >= 86400e6 AND age < 8 * 86400e6) AS returned
FROM registered_orders
WHERE on_first_day
GROUP BY customer_id, registered
