-- uses: order_versions, customer_versions
SELECT DISTINCT order_id, customer_id, c.created_at AS registration_time,
       o.created_at AS order_time,
       date_diff('microsecond', c.created_at, o.created_at) / 1e6 AS seconds_since_signup
FROM order_versions o JOIN customer_versions c USING (customer_id)
WHERE o.created_at >= c.created_at AND o.created_at < c.created_at + INTERVAL 1 DAY
