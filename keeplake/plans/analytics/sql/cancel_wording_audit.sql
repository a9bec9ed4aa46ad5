-- uses: source_orders
SELECT CASE WHEN description IS NULL THEN 'no_description'
            WHEN contains(description, 'cancelled') THEN 'cancelled'
            WHEN contains(description, 'canceled') THEN 'canceled'
            WHEN regexp_matches(description, '[cC][aA][nN][cC][eE][lL][lL]?[eE][dD]')
                THEN 'other_case'
            WHEN regexp_matches(description, '[cC][aA][nN][cC][eE][lL]') THEN 'other_cancel'
            ELSE 'none' END AS wording,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       sum(cost) AS total_cost, count(*) / sum(count(*)) OVER () AS order_share
FROM source_orders
GROUP BY wording
