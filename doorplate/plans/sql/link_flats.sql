SELECT * FROM link_sales_to_certificates WHERE rule_no BETWEEN 74 AND 119
