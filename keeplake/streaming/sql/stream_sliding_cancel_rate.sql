-- uses: order_versions
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end,
       count(DISTINCT order_id) AS order_count,
       count(DISTINCT order_id) FILTER (cancelled) AS cancelled_orders,
       cancelled_orders / order_count AS cancelled_share
FROM (SELECT order_id, cancelled,
             date_trunc('hour', created_at) - to_hours(unnest(range(24))) AS window_start
      FROM order_versions WHERE created_at IS NOT NULL)
GROUP BY window_start
