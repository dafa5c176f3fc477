SELECT * FROM link_sales_to_certificates WHERE rule_no BETWEEN 28 AND 40
