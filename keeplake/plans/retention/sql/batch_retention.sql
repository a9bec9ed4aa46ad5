-- uses: registered_orders
SELECT customer_id,
       coalesce(count(*) > 1
                AND max(created_at) < min(created_at) + INTERVAL 2 HOUR
                AND count(*) FILTER (contains(description, 'cancelled')) * 10 > count(*) * 3
                AND count(DISTINCT product) <= 2
                AND max(created_at) > '2025-02-28 23:59:00', false)::INT AS at_risk_customer
FROM registered_orders
WHERE registered >= '2025-02-28'
GROUP BY customer_id
