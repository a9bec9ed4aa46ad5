-- uses: source_customers, source_orders
WITH texts AS (
    SELECT 'customers' AS table_name,
           ['customer_id', 'name', 'birthday', 'membership_level', 'shipping_address', 'created_at']
               AS names,
           [customer_id::VARCHAR, name, birthday::VARCHAR, membership_level, shipping_address,
            created_at::VARCHAR] AS cells
    FROM source_customers
    UNION ALL
    SELECT 'orders', ['order_id', 'customer_id', 'product', 'cost', 'description', 'created_at'],
           [order_id::VARCHAR, customer_id::VARCHAR, product, if(cost = 0, 0, cost)::VARCHAR,
            description, created_at::VARCHAR]
    FROM source_orders
)
SELECT table_name, names[place] AS column_name, place::INT AS column_position,
       count(*) AS row_count,
       count(*) - count(cells[place]) AS null_count, count(DISTINCT cells[place]) AS distinct_count
FROM (SELECT *, unnest(range(1, 7)) AS place FROM texts)
GROUP BY ALL
