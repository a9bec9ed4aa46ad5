-- uses: landed_orders
WITH lags AS (
    SELECT date_trunc('hour', min(processed_at)) AS hour_start,
           date_diff('microsecond', min(created_at), min(processed_at)) / 1e6 AS seconds
    FROM landed_orders
    WHERE order_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY order_id
)
SELECT hour_start, count(*) AS order_count,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_lag,
       list(seconds ORDER BY seconds)[(count(*) * 99 + 99) // 100] AS p99_lag,
       max(seconds) AS max_lag,
       count(*) FILTER (seconds >= 60) AS missed_recency,
       count(*) FILTER (seconds > 86400) AS missed_lookback
FROM lags
GROUP BY hour_start
