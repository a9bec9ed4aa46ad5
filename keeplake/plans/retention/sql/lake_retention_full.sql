-- uses: landed_customers, landed_orders
WITH newcomers AS (SELECT * FROM landed_customers WHERE created_at >= '2025-02-21'),
pairs AS (
    SELECT o.*, regexp_matches(description, 'cancell?ed') AS cancelled
    FROM landed_orders o JOIN newcomers USING (customer_id)
    WHERE o.created_at >= '2025-02-21'
),
figures AS (
    SELECT customer_id, count(order_id) AS n, count(DISTINCT product) AS products,
           avg(cost) AS mean, sum(cost) AS spent, count(*) FILTER (cancelled) AS cancels,
           min(created_at) AS earliest, max(created_at) AS latest,
           date_diff('second', earliest, latest) AS span,
           date_diff('second', latest, TIMESTAMP '2025-02-22') AS idle
    FROM pairs GROUP BY customer_id
)
SELECT customer_id, name, created_at AS registration_time, membership_level,
       n AS total_orders, products AS unique_products, mean AS avg_order_value,
       spent AS total_spent, cancels AS cancelled_orders,
       if(n > 0, round(cancels / n * 100), NULL) AS cancellation_rate,
       earliest AS first_order_time, latest AS last_order_time,
       span / 3600 AS session_duration_hours, idle / 60 AS minutes_since_last_order,
       (n > 1 AND span < 7200 AND cancels * 10 > n * 3 AND products <= 2 AND idle < 60)::INT
           AS at_risk_customer,
       if(customer_id & 1 = 1, 'treatment', 'control') AS test_group,
       at_risk_customer = 1 AND customer_id & 1 = 1 AS trigger_retention_campaign
FROM newcomers JOIN figures USING (customer_id)
