-- uses: order_versions
SELECT order_id, customer_id, msg_timestamp AS cancelled_at,
       date_diff('microsecond', created_at, msg_timestamp) / 1e6 AS delay_seconds,
       log_rank > min(log_rank) OVER w AS seen_open,
       NOT arg_max(cancelled, log_rank) OVER w AS reopened
FROM order_versions
WINDOW w AS (PARTITION BY order_id)
QUALIFY log_rank = min(log_rank) FILTER (cancelled) OVER w
