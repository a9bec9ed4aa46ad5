-- uses: registered_orders
-- The five rules for each customer of the source's last 24 hours.
SELECT customer_id, count(*) AS orders, count(*) FILTER (cancelled) AS cancels,
       [orders > 1,
        date_diff('second', min(created_at), max(created_at)) < 7200,
        cancels * 10 > orders * 3,
        count(DISTINCT product) <= 2,
        date_diff('second', max(created_at), TIMESTAMP '2025-03-01') < 60] AS passed,
       NOT list_contains(passed, false) AS at_risk
FROM registered_orders
WHERE registered >= '2025-02-28' AND created_at >= '2025-02-28'
GROUP BY customer_id
