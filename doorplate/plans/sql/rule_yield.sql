WITH flagged AS (
    SELECT rule_no, transaction_uid, rule_no = min(rule_no) OVER (PARTITION BY transaction_uid) AS lowest
    FROM link_sales_to_certificates
), counts AS (
    SELECT rule_no, tier, count(transaction_uid) AS links, count(DISTINCT transaction_uid) FILTER (lowest) AS sale_count
    FROM standard_rules LEFT JOIN flagged USING (rule_no)
    GROUP BY ALL
)
SELECT *, 100 * sum(sale_count) OVER (ORDER BY rule_no)
              / (SELECT nullif(count(*), 0) FROM clean_sales JOIN common_postcodes USING (postcode)) AS cumulative_pct
FROM counts
