-- uses: source_customers, source_orders
-- Orders of known customers, with the microseconds since their registration.
SELECT o.*, c.created_at AS registered, epoch_us(o.created_at) - epoch_us(c.created_at) AS age,
       o.created_at >= c.created_at AND o.created_at < c.created_at + INTERVAL 1 DAY AS on_first_day
FROM source_orders o JOIN source_customers c USING (customer_id)
