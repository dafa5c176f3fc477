SELECT transaction_uid, certificate_id, s.postcode
FROM clean_sales s
JOIN clean_certificates c ON s.postcode = c.postcode
    AND replace(saon || ',' || street, ' ', '') = replace(add1 || ',' || regexp_extract(add2, '(?s) (.*)', 1), ' ', '')
WHERE s.propertytype = 'F' AND saon <> '' AND NOT regexp_matches(paon, '\p{Nd}|,')
  AND s.postcode IN (SELECT postcode FROM postcode_blocks WHERE unambiguous)
