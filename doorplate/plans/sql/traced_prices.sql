SELECT * FROM priced_sales(link_first_tier := link_sales_to_certificates)
JOIN (SELECT transaction_uid, tier, min(rule_no) AS first_rule FROM link_sales_to_certificates GROUP BY ALL)
USING (transaction_uid)
