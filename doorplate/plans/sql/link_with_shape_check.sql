SELECT transaction_uid, certificate_id, 113 AS rule_no,
       NOT regexp_matches(add, '\p{Nd},[\t-\r\x85\pZ]\p{Nd}') AS accepted
FROM clean_sales s
JOIN clean_certificates c ON s.postcode = c.postcode
    AND replace('FLAT' || paon || translate(street, '-''./', ''), ' ', '') = translate(add, '-''./, ', '')
WHERE s.propertytype = 'F' AND saon = '' AND regexp_matches(paon, '^\p{Nd}') AND paon NOT LIKE '%-%'
UNION ALL
SELECT transaction_uid, certificate_id, 176, NOT regexp_matches(add1, '\p{Nd}[A-T]')
FROM clean_certificates c
JOIN parse_certificate_addresses USING (certificate_id)
JOIN clean_sales s ON s.postcode = c.postcode
    AND translate(replace(saon, 'APARTMENT ', ''), '/ ', '') || ',' || translate(paon, '''. ', '') || ','
        || translate(street, ''' ', '') = translate(first_number || ',' || add2, '''./ ', '')
WHERE s.propertytype = 'F' AND saon LIKE '%APARTMENT %'
