-- uses: registered_orders
SELECT customer_id, count(*) AS total_orders, count(*) FILTER (cancelled) AS cancelled_orders,
       (total_orders > 1
        AND date_diff('second', min(created_at), max(created_at)) < 86400
        AND cancelled_orders * 10 > total_orders * 3
        AND count(DISTINCT product) <= 2
        AND date_diff('second', max(created_at), TIMESTAMP '2025-02-26') < 86400
       )::INT AS at_risk_customer,
       if(customer_id & 1 = 1, 'treatment', 'control') AS test_group,
       at_risk_customer = 1 AND customer_id & 1 = 1 AS trigger_retention_campaign
FROM registered_orders
WHERE registered >= '2025-02-19' AND registered < '2025-02-26'
  AND created_at >= '2025-02-19' AND created_at < '2025-02-26'
GROUP BY customer_id
