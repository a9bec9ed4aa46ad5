-- uses: customer_changes
WITH real_changes AS (
    SELECT *, (deleted, name, birthday, membership_level, shipping_address, created_at) AS state
    FROM customer_changes
    QUALIFY deleted OR state IS DISTINCT FROM lag(state)
        OVER (PARTITION BY customer_id ORDER BY log_rank)
)
SELECT customer_id, count(*) FILTER (NOT deleted) OVER w AS version_no,
       name, birthday, membership_level, shipping_address, created_at,
       msg_timestamp AS valid_from, lead(msg_timestamp) OVER w AS valid_to,
       valid_to IS NULL AS is_current
FROM real_changes
WINDOW w AS (PARTITION BY customer_id ORDER BY log_rank)
QUALIFY NOT deleted
