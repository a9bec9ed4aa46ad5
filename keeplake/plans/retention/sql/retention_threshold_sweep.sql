-- uses: first_days
WITH grid AS (
    SELECT * FROM unnest([1, 2, 3]) a(min_orders), unnest([1, 2, 6, 24]) b(max_hours),
                  unnest([10, 30, 50]) c(min_cancel_pct), unnest([2, 3, 5]) d(max_products)
),
verdicts AS (
    SELECT grid.*, NOT returned AS churned,
           orders >= min_orders AND span < max_hours * 3600
               AND cancels * 100 > orders * min_cancel_pct AND products < max_products AS hit
    FROM grid LEFT JOIN first_days ON registered < '2025-02-21'
)
SELECT min_orders, max_hours, min_cancel_pct, max_products,
       count(*) FILTER (hit) AS flagged, count(*) FILTER (hit AND churned) AS flagged_churned,
       flagged_churned / nullif(flagged, 0) AS precision_rate,
       flagged_churned / nullif(count(*) FILTER (churned), 0) AS recall_rate
FROM verdicts
GROUP BY min_orders, max_hours, min_cancel_pct, max_products
