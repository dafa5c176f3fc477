SELECT certificate_id, postcode, regexp_replace(add1, '([GHIJ])0([1-9])', '\1\2', 'g') AS unpadded,
       replace(regexp_extract_all(replace(add1, 'FLAT ', ''), '[^\t-\r\x85\pZ]+')[1], ',', '') AS unit_token,
       regexp_extract_all(add1, '-*\p{Nd}+\.*\p{Nd}*')[1] AS first_number,
       translate(add, '-''./, ', '') AS full_key, translate(add1 || ',' || add2, '''./ ', '') AS lines_key
FROM clean_certificates
