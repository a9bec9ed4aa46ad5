-- uses: registered_orders
WITH candidates AS (
    SELECT *, date_trunc('hour', registered) + to_hours(unnest(range(26))) AS moment
    FROM registered_orders
)
SELECT moment AS analysis_timestamp, customer_id, count(*) AS total_orders,
       count(*) FILTER (cancelled) AS cancelled_orders, count(DISTINCT product) AS unique_products,
       (total_orders > 1
        AND date_diff('second', min(created_at), max(created_at)) < 7200
        AND cancelled_orders * 10 > total_orders * 3
        AND unique_products <= 2
        AND date_diff('second', max(created_at), moment) < 60)::INT AS at_risk_customer
FROM candidates
WHERE moment <= '2025-03-01'
  AND registered >= moment - INTERVAL 1 DAY AND registered < moment
  AND created_at >= moment - INTERVAL 1 DAY AND created_at < moment
GROUP BY moment, customer_id
