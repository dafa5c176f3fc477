SELECT * FROM publish_price_per_sqm(price_paid := delivered_sales, clean_certificates := cleaned_delivered_certificates)
