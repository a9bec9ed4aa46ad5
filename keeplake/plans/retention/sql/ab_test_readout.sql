-- uses: first_days
WITH arms AS (
    SELECT count(*) FILTER (customer_id & 1 = 0) AS control_size,
           count(*) FILTER (customer_id & 1 = 1) AS treatment_size,
           count(*) FILTER (customer_id & 1 = 0 AND returned) AS control_returned,
           count(*) FILTER (customer_id & 1 = 1 AND returned) AS treatment_returned,
           avg(returned::INT) AS p
    FROM first_days
    WHERE registered < '2025-02-21'
      AND orders > 1 AND span < 7200 AND cancels * 10 > orders * 3 AND products <= 2
)
SELECT * EXCLUDE (p),
       treatment_returned / nullif(treatment_size, 0)
           - control_returned / nullif(control_size, 0) AS lift,
       lift / nullif(sqrt(p * (1 - p)
                          * (1 / nullif(control_size, 0) + 1 / nullif(treatment_size, 0))), 0)
           AS z_score
FROM arms
