SELECT transaction_uid, certificate_id, 67 AS rule_no, c.propertytype NOT IN ('Flat', 'Maisonette') AS accepted
FROM clean_sales s
JOIN clean_certificates c ON s.postcode = c.postcode
    AND translate(paon || street, ', ', '') = translate(replace(add, 'UNIT ', ''), ', ', '')
WHERE saon = '' AND s.propertytype <> 'F'
UNION ALL
SELECT transaction_uid, certificate_id, 140, c.propertytype IN ('Flat', 'Maisonette')
FROM clean_sales s
JOIN clean_certificates c ON s.postcode = c.postcode
    AND translate(replace(saon, 'FLAT ', '') || paon || street, ', ', '') = translate(add, ', ', '')
WHERE s.propertytype = 'F' AND saon LIKE '%FLAT %' AND NOT regexp_matches(paon, '^\p{Nd}')
