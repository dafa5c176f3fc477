WITH cases AS (
    SELECT DISTINCT rule_id AS removed, transaction_uid FROM rule_table_hits
), remaining AS (
    SELECT removed, transaction_uid, certificate_id
    FROM cases JOIN rule_table_hits USING (transaction_uid)
    WHERE rule_id <> removed
    QUALIFY tier = min(tier) OVER (PARTITION BY removed, transaction_uid)
), without_rule AS (
    SELECT removed, transaction_uid, list_sort(list(DISTINCT certificate_id)) AS reduced FROM remaining GROUP BY ALL
), with_all AS (
    SELECT transaction_uid, list_sort(list(certificate_id)) AS whole FROM link_by_rule_table GROUP BY ALL
)
SELECT rule_id, count(whole) AS sales_hit, count(whole) - count(reduced) AS sales_lost,
       count(*) FILTER (whole <> reduced) AS sales_changed
FROM cases
JOIN with_all USING (transaction_uid)
LEFT JOIN without_rule USING (removed, transaction_uid)
RIGHT JOIN match_rules ON rule_id = removed
GROUP BY rule_id
