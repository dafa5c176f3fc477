-- Each unlinked sale with each certificate of its postcode whose address has the same digits.
SELECT transaction_uid, certificate_id,
       translate(saon || paon || street, '-''./, ', '') AS a, translate(add, '-''./, ', '') AS b
FROM clean_sales s
JOIN clean_certificates c ON s.postcode = c.postcode
    AND regexp_replace(saon || paon || street, '[^0-9]', '', 'g') = regexp_replace(add, '[^0-9]', '', 'g')
WHERE s.postcode <> '' AND a <> '' AND b <> '' AND transaction_uid NOT IN (SELECT transaction_uid FROM link_first_tier)
