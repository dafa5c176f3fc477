-- Each raw certificate, cleaned on its own.
WITH texts AS (
    SELECT *, [translate(regexp_replace(upper(coalesce(line, '')), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'),
                         '[](){}', '      ') FOR line IN [address1, address2, address3, address]] AS lines
    FROM certificates
)
SELECT certificate_id, lines[1] AS add1, lines[2] AS add2, lines[3] AS add3, lines[4] AS add,
       translate(coalesce(postcode, ''), '[](){}', '      ') AS postcode,
       translate(coalesce(property_type, ''), '[](){}', '      ') AS propertytype,
       inspection_date AS inspectiondate, lodgement_date AS lodgementdate,
       CASE WHEN NOT isnan(total_floor_area) THEN total_floor_area END AS tfarea,
       CASE WHEN NOT isnan(number_habitable_rooms) THEN number_habitable_rooms END AS numberrooms
FROM texts
