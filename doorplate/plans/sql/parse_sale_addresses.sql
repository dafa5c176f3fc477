SELECT transaction_uid, regexp_extract(paon, '^[^,]*') AS paon_head, regexp_extract(paon, '(?s),(.*)', 1) AS paon_tail,
       regexp_extract_all(paon, '[^\t-\r\x85\pZ]+')[1] AS first_token,
       regexp_extract_all(paon, '[^\t-\r\x85\pZ]+')[-1] AS last_token,
       regexp_extract_all(paon, '-*\p{Nd}+\.*\p{Nd}*')[1] AS house_number,
       regexp_extract_all(saon, '-*\p{Nd}+\.*\p{Nd}*')[1] AS unit_number
FROM clean_sales
