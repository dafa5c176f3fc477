SELECT transaction_uid, certificate_id,
       CASE WHEN saon = 'FLAT' THEN 'flat'
            WHEN saon = 'APARTMENT' AND c.propertytype IN ('Flat', 'Maisonette') THEN 'apartment'
            WHEN s.propertytype <> 'F' AND c.propertytype NOT IN ('Flat', 'Maisonette')
                 AND NOT regexp_matches(saon, '\p{Nd}|FLOOR|UPPER|BASEMENT|LOWER|FLAT') THEN 'house' END AS reason
FROM clean_sales s
JOIN clean_certificates c ON s.postcode = c.postcode
    AND translate(paon, '''. ', '') || ',' || translate(street, ''' ', '') = translate(add, '-./ ', '')
WHERE saon <> '' AND reason IS NOT NULL
