SELECT certificate_id AS id, upper(address1) AS add1, upper(address2) AS add2, upper(address3) AS add3,
       upper(address) AS add, postcode, property_type AS propertytype, inspection_date AS inspectiondate,
       lodgement_date AS lodgementdate, total_floor_area AS tfarea, number_habitable_rooms AS numberrooms
FROM delivered_certificates
