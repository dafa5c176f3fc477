SELECT line_id, fields[1] AS transaction_uid,
       CASE WHEN regexp_full_match(fields[2], '[+-]?\d+') THEN try_cast(fields[2] AS INT) END AS price,
       CASE WHEN regexp_full_match(fields[3], '\d{4}-\d\d-\d\d( \d\d:\d\d(:\d\d)?)?')
            THEN try_strptime(fields[3], ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S']) END AS date_of_transfer,
       fields[4] AS postcode, fields[5] AS property_type, fields[6] AS old_new, fields[7] AS duration,
       fields[8] AS paon, fields[9] AS saon, fields[10] AS street, fields[11] AS locality, fields[12] AS town_city,
       fields[13] AS district, fields[14] AS county, fields[15] AS category_type, fields[16] AS record_status,
       CASE WHEN len(fields) <> 16 THEN 'field_count' WHEN price IS NULL AND fields[2] IS NOT NULL THEN 'price'
            WHEN date_of_transfer IS NULL AND fields[3] IS NOT NULL THEN 'date' END AS problem
FROM csv_fields(csv_lines := price_paid_csv)
WHERE line_text <> ''
