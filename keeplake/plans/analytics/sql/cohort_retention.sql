-- uses: registered_orders
WITH cohorts AS (
    SELECT created_at::DATE AS cohort_date, count(*) AS cohort_size
    FROM source_customers GROUP BY ALL
)
SELECT cohort_date, (age // 86400000000)::INT AS day_number, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS order_count,
       active_customers / cohort_size AS retention_rate
FROM registered_orders JOIN cohorts ON cohort_date = registered::DATE
WHERE age >= 0
GROUP BY cohort_date, day_number, cohort_size
