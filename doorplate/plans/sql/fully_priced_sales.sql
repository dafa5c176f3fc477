SELECT * FROM priced_sales(link_first_tier := link_sales_to_certificates)
