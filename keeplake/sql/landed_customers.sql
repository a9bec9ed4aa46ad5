-- The customers lake, with times as plain UTC timestamps.
SELECT * REPLACE (make_timestamp(epoch_us(created_at)) AS created_at,
                  make_timestamp(epoch_us(processed_at)) AS processed_at)
FROM lake_customers
