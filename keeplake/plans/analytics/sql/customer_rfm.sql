-- uses: source_orders
WITH buyers AS (
    SELECT customer_id,
           (date_diff('microsecond', max(created_at), TIMESTAMP '2025-03-01') // 86400000000)::INT
               AS recency_days,
           count(*) AS frequency,
           sum(if(cost BETWEEN 0 AND 1e9, round(cost * 100), 0)::BIGINT)::BIGINT AS spent_cents
    FROM source_orders
    WHERE created_at < '2025-03-01' AND NOT cancelled
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
