SELECT entry_id,
       regexp_replace(postcode, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS postcode,
       regexp_replace(add1, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS add1,
       regexp_replace(street, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS street
FROM address_dictionary
WHERE postcode IS NOT NULL
