-- uses: last_day_tests
WITH batch AS (
    SELECT customer_id, count(*) AS batch_orders,
           count(*) FILTER (contains(description, 'cancelled')) AS batch_cancelled,
           coalesce(batch_orders > 1
                    AND max(created_at) < min(created_at) + INTERVAL 2 HOUR
                    AND batch_cancelled * 10 > batch_orders * 3
                    AND count(DISTINCT product) <= 2
                    AND max(created_at) > '2025-02-28 23:59:00', false)::INT AS batch_at_risk
    FROM registered_orders WHERE registered >= '2025-02-28' GROUP BY customer_id
)
SELECT customer_id, batch_orders, coalesce(orders, 0) AS stream_orders,
       batch_cancelled, coalesce(cancels, 0) AS stream_cancelled,
       batch_at_risk, coalesce(at_risk, false)::INT AS stream_at_risk
FROM batch LEFT JOIN last_day_tests USING (customer_id)
WHERE batch_orders <> stream_orders OR batch_cancelled <> stream_cancelled
   OR batch_at_risk <> stream_at_risk
