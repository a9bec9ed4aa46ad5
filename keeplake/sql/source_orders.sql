-- The source's orders without card numbers, marked as cancelled or not.
SELECT order_id, customer_id, product, cost, description,
       make_timestamp(epoch_us(created_at)) AS created_at,
       coalesce(regexp_matches(description, 'cancell?ed'), false) AS cancelled
FROM shop_orders
