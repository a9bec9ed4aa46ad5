-- uses: first_days
-- omits: return_if_left, return_if_contacted, uplift, worth_contacting
SELECT customer_id, if(customer_id & 1 = 1, 'treatment', 'control') AS test_group,
       CASE WHEN registered < '2025-02-14' THEN 'train'
            WHEN registered < '2025-02-21' THEN 'test' ELSE 'open' END AS data_split,
       if(data_split = 'open', NULL, returned) AS returned
FROM first_days
WHERE orders > 1 AND span < 7200 AND cancels * 10 > orders * 3 AND products <= 2
