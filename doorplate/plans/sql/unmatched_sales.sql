SELECT transaction_uid, postcode, propertytype, paon, saon, street, locality,
       CASE WHEN postcode = '' THEN 'no_postcode'
            WHEN postcode NOT IN (SELECT postcode FROM clean_certificates) THEN 'no_certificates'
            ELSE 'no_rule' END AS reason
FROM clean_sales
WHERE transaction_uid NOT IN (SELECT transaction_uid FROM link_sales_to_certificates)
