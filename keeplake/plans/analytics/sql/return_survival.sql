-- uses: registered_orders
WITH returns AS (
    SELECT customer_id, min(created_at) AS returned_at FROM registered_orders
    WHERE age >= 86400e6 AND created_at < '2025-03-01' GROUP BY customer_id
),
durations AS (
    SELECT membership_level, returned_at,
           (date_diff('microsecond', created_at, coalesce(returned_at, TIMESTAMP '2025-03-01'))
            // 86400000000)::INT AS day_number
    FROM source_customers LEFT JOIN returns USING (customer_id)
    WHERE created_at < '2025-03-01'
),
per_day AS (
    SELECT membership_level, day_number,
           (sum(count(*)) OVER (PARTITION BY membership_level ORDER BY day_number DESC))::BIGINT
               AS waiting,
           count(returned_at) AS returned, count(*) - count(returned_at) AS censored
    FROM durations GROUP BY membership_level, day_number
)
SELECT *, product(1 - returned / waiting) OVER (PARTITION BY membership_level ORDER BY day_number)
              AS still_away
FROM per_day
