SELECT * FROM conformed_sales(price_paid := distinct_sales)
