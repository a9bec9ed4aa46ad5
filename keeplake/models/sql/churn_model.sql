-- uses: first_days
-- omits: churn_probability
SELECT customer_id,
       CASE WHEN registered < '2025-02-14' THEN 'train'
            WHEN registered < '2025-02-21' THEN 'test' ELSE 'open' END AS data_split,
       if(data_split = 'open', NULL, NOT returned) AS churned
FROM first_days
