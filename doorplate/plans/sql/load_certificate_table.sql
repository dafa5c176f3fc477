SELECT certificate_id AS id, * EXCLUDE (certificate_id)
FROM cleaned_delivered_certificates
WHERE postcode IN (SELECT postcode FROM load_sales_table)
