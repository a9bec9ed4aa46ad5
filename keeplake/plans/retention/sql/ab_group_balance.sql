-- uses: source_customers
SELECT created_at::DATE AS registration_date, membership_level,
       count(*) FILTER (customer_id & 1 = 0) AS control_size,
       count(*) FILTER (customer_id & 1 = 1) AS treatment_size,
       (control_size - treatment_size) ** 2 / count(*) AS chi_square,
       chi_square > 10.828 AS unbalanced
FROM source_customers
GROUP BY registration_date, membership_level
