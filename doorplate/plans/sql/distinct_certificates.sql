-- Each raw certificate once, under its smallest id.
SELECT min(certificate_id) AS certificate_id, address1, address2, address3, address, postcode, property_type,
       inspection_date, lodgement_date, total_floor_area, number_habitable_rooms
FROM certificates
GROUP BY ALL
