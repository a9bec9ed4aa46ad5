-- The source's customers, with times as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at) FROM shop_customers
