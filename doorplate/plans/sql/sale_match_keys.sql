WITH bare AS (
    SELECT *, replace(saon, '/', '') || translate(paon, '''.', '') AS home, replace(street, '''', '') AS road
    FROM clean_sales JOIN parse_sale_addresses USING (transaction_uid)
)
SELECT transaction_uid, postcode,
       replace(saon || paon || ',' || street, ' ', '') AS plain_key,
       replace(saon || ',' || paon || street, ' ', '') AS unit_key,
       replace(home || ',' || road, ' ', '') AS street_key,
       replace(home || ',' || translate(locality, '''.', ''), ' ', '') AS locality_key,
       translate(home || road, ', ', '') AS compact_key,
       CASE WHEN paon LIKE '%,%' THEN replace(paon_tail || ',' || paon_head, ' ', '') END AS swapped_key
FROM bare
