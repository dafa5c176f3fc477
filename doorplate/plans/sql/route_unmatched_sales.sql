SELECT transaction_uid, postcode, propertytype, paon, saon, street, locality,
       CASE WHEN saon <> '' THEN 'unit' WHEN propertytype = 'F' THEN 'flat' ELSE 'house' END AS route, certificate_count
FROM clean_sales JOIN postcode_blocks USING (postcode)
WHERE certificate_count > 0 AND transaction_uid NOT IN (SELECT transaction_uid FROM link_first_tier)
