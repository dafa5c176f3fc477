SELECT transaction_uid, certificate_id, 40 AS rule_no
FROM clean_sales s
JOIN sale_match_keys USING (transaction_uid)
JOIN clean_certificates c ON s.postcode = c.postcode AND swapped_key = translate(add1, '-''./ ', '')
WHERE saon = ''
UNION ALL
SELECT transaction_uid, certificate_id, 195
FROM clean_sales s
JOIN clean_certificates c ON s.postcode = c.postcode
    AND translate(paon || replace(saon, 'FLAT ', '') || street, ', ', '') = translate(add, ', ', '')
WHERE regexp_matches(saon, 'FLAT[\t-\r\x85\pZ][A-Z]$') AND regexp_matches(paon, '^\p{Nd}')
  AND c.propertytype IN ('Flat', 'Maisonette')
