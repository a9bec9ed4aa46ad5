-- uses: registered_orders
WITH moments AS (
    SELECT DISTINCT customer_id, created_at AS moment FROM registered_orders WHERE on_first_day
),
tested AS (
    SELECT customer_id, moment, count(*) AS n,
           n > 1 AND date_diff('second', min(created_at), moment) < 7200
               AND count(*) FILTER (cancelled) * 10 > n * 3
               AND count(DISTINCT product) <= 2 AS flagged
    FROM moments JOIN registered_orders USING (customer_id)
    WHERE on_first_day AND created_at <= moment
    GROUP BY customer_id, moment
)
SELECT customer_id, count(*) AS checks, count(*) FILTER (flagged) AS flagged_checks,
       min(moment) FILTER (flagged) AS first_flagged_at,
       arg_min(n, moment) FILTER (flagged) AS orders_at_flag
FROM tested
GROUP BY customer_id
