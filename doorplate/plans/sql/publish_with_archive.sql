SELECT transaction_uid, coalesce(origin, 'current') AS origin, coalesce(record_id, certificate_id::VARCHAR) AS record_id,
       inspectiondate, dateoftransfer, p.postcode, county, district, price, p.tfarea, priceper, p.propertytype,
       categorytype
FROM fully_priced_sales(clean_certificates := certificates_of_both_origins) p
JOIN certificates_of_both_origins USING (certificate_id)
LEFT JOIN archived_certificates USING (certificate_id)
