WITH keys AS (
    SELECT transaction_uid, postcode, unnest([1, 2, 3]) AS rule_no,
           unnest([saon || ',' || paon || street, saon || ',' || paon || ',' || street,
                   regexp_replace(saon || paon, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') || ',' || street]) AS key
    FROM clean_sales
)
SELECT transaction_uid, certificate_id, min(rule_no) AS rule_no
FROM keys k JOIN clean_certificates c ON k.postcode = c.postcode
    AND replace(regexp_replace(key, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ' ', '') = replace(add, ' ', '')
GROUP BY ALL
