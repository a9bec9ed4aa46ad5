-- uses: last_day_tests
SELECT rule_no, rule_name, count(passed) AS tested, count(*) FILTER (passed[rule_no]) AS passing,
       count(*) FILTER (NOT list_contains(passed[:rule_no], false)) AS passing_so_far,
       count(*) FILTER (NOT passed[rule_no] AND list_sum(passed::INT[]) = 4) AS failing_only
FROM (VALUES (1, 'orders'), (2, 'session'), (3, 'cancellations'), (4, 'products'), (5, 'recency'))
    AS rules(rule_no, rule_name)
LEFT JOIN last_day_tests ON true
GROUP BY rule_no, rule_name
