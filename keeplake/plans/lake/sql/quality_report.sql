WITH customer_counts AS (
    SELECT count(*) AS rows_checked,
           count(*) - count(customer_id) AS customers_null_key,
           count(customer_id) - count(DISTINCT customer_id) AS customers_duplicate_key,
           count(*) FILTER (length(name) > 255) AS customers_long_name,
           count(*) FILTER (length(membership_level) > 50) AS customers_long_level,
           count(*) FILTER (membership_level NOT IN ('free', 'pro', 'elite'))
               AS customers_unknown_level
    FROM lake_customers
),
order_counts AS (
    SELECT count(*) AS rows_checked,
           count(*) - count(order_id) AS orders_null_key,
           count(order_id) - count(DISTINCT order_id) AS orders_duplicate_key,
           count(*) - count(customer_id) AS orders_null_customer,
           (SELECT count(customer_id) FROM lake_orders ANTI JOIN lake_customers USING (customer_id))
               AS orders_orphan,
           count(*) FILTER (length(product) > 255) AS orders_long_product
    FROM lake_orders
)
SELECT rule_name, violations, rows_checked
FROM customer_counts UNPIVOT (violations FOR rule_name IN (COLUMNS('customers_.*')))
UNION ALL
SELECT rule_name, violations, rows_checked
FROM order_counts UNPIVOT (violations FOR rule_name IN (COLUMNS('orders_.*')))
