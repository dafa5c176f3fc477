SELECT * FROM link_sales_to_certificates WHERE rule_no >= 120
