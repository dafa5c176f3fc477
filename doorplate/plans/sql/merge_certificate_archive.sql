WITH records AS (
    SELECT DISTINCT 'current' AS origin, certificate_id::VARCHAR AS record_id, postcode, address, property_type,
           inspection_date, lodgement_date, total_floor_area, number_habitable_rooms,
           concat(address1, address2, address3) AS lines, NULL::TIMESTAMP AS lodged_at
    FROM certificates
    UNION ALL
    SELECT 'archive', archive_key, postcode,
           nullif(concat_ws(', ', nullif(address1, ''), nullif(address2, ''), nullif(address3, '')), ''),
           property_type, inspection_date, lodged_at::DATE, floor_area, habitable_rooms,
           concat(address1, address2, address3), lodged_at
    FROM certificate_archive
)
SELECT * EXCLUDE (lines, lodged_at)
FROM records
QUALIFY origin = 'current' OR 1 = row_number() OVER (
    PARTITION BY postcode, inspection_date, lodgement_date, regexp_replace(upper(lines), '[^\pL\p{Nd}]', '', 'g')
    ORDER BY origin DESC, lodged_at DESC, record_id)
