SELECT * FROM link_sales_to_certificates WHERE rule_no BETWEEN 41 AND 73
