-- uses: order_changes, customer_changes
SELECT customer_id, membership_level, count(*) AS total_orders,
       count(*) FILTER (cancelled) AS cancelled_orders,
       (total_orders > 1
        AND date_diff('second', min(o.created_at), max(o.created_at)) < 7200
        AND cancelled_orders * 10 > total_orders * 3
        AND count(DISTINCT product) <= 2
        AND date_diff('second', max(o.created_at), TIMESTAMP '2025-03-01') < 60
       )::INT AS at_risk_customer,
       at_risk_customer = 1 AND customer_id & 1 = 1 AS trigger_retention_campaign
FROM customer_changes c JOIN order_changes o USING (customer_id)
WHERE c.is_last AND o.is_last AND c.created_at >= '2025-02-28' AND o.created_at >= '2025-02-28'
GROUP BY customer_id, membership_level
