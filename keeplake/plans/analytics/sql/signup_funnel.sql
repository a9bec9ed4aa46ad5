-- uses: registered_orders
WITH stages AS (
    SELECT created_at::DATE AS registration_date,
           customer_id IN (SELECT customer_id FROM registered_orders) AS bought,
           customer_id IN (SELECT customer_id FROM registered_orders WHERE on_first_day) AS early,
           customer_id IN (SELECT customer_id FROM registered_orders
                           WHERE on_first_day AND NOT cancelled) AS held,
           customer_id IN (SELECT customer_id FROM registered_orders WHERE age >= 86400e6) AS late
    FROM source_customers WHERE created_at IS NOT NULL
)
SELECT registration_date, count(*) AS registered, count(*) FILTER (early) AS ordered,
       count(*) FILTER (held) AS kept, count(*) FILTER (held AND late) AS came_back,
       count(*) FILTER (NOT bought) AS never_ordered
FROM stages
GROUP BY registration_date
