-- uses: source_orders
SELECT day,
       count(*) FILTER (age = 0) AS order_count,
       count(DISTINCT customer_id) FILTER (age < 1) AS active_1d,
       count(DISTINCT customer_id) FILTER (age < 7) AS active_7d,
       count(DISTINCT customer_id) FILTER (age < 28) AS active_28d
FROM (
    SELECT day, customer_id, day - created_at::DATE AS age
    FROM (SELECT DISTINCT created_at::DATE AS day FROM source_orders)
    JOIN source_orders ON created_at::DATE <= day
)
GROUP BY day
