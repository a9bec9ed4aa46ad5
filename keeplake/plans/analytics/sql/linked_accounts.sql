WITH RECURSIVE holdings AS (
    SELECT customer_id, 'address' AS kind, trim(shipping_address, ' ') AS value FROM shop_customers
    UNION
    SELECT customer_id, 'card', trim(credit_card_number, ' ')
    FROM shop_orders SEMI JOIN shop_customers USING (customer_id)
),
spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY kind, value) AS b
    FROM holdings WHERE value <> ''
),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM shop_customers
    WHERE customer_id NOT IN (SELECT a FROM links WHERE b < a)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = customer_id
),
grouped AS (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
       row_number() OVER (PARTITION BY group_id ORDER BY created_at, customer_id) = 1
           AS is_first_account
FROM grouped JOIN shop_customers USING (customer_id)
