SELECT transactionid, s.* EXCLUDE (transaction_uid)
FROM clean_sales(price_paid := delivered_sales) s
JOIN number_sales(price_paid := delivered_sales) n ON n.transaction_uid = s.transaction_uid
WHERE s.postcode IN (SELECT postcode FROM cleaned_delivered_certificates)
