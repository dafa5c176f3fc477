SELECT * FROM link_first_tier(clean_sales := conformed_sales, clean_certificates := standardised_certificates)
