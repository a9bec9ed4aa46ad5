-- uses: customer_versions
WITH moved AS (
    SELECT customer_id, msg_timestamp::DATE AS move_date,
           lag(membership_level) OVER w AS from_level, membership_level AS to_level
    FROM customer_versions
    WINDOW w AS (PARTITION BY customer_id ORDER BY log_rank)
    QUALIFY row_number() OVER w > 1 AND from_level IS DISTINCT FROM to_level
)
SELECT move_date, from_level, to_level,
       CASE WHEN from_level || '>' || to_level IN ('free>pro', 'free>elite', 'pro>elite')
           THEN 'upgrade'
            WHEN from_level || '>' || to_level IN ('pro>free', 'elite>free', 'elite>pro')
                THEN 'downgrade'
            ELSE 'other' END AS direction,
       count(*) AS moves, count(DISTINCT customer_id) AS customers
FROM moved
GROUP BY move_date, from_level, to_level
