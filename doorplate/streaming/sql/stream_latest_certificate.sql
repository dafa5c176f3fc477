SELECT postcode, translate(add, '-''./, ', '') AS address_key, certificate_id, inspectiondate, tfarea, numberrooms
FROM standardised_certificates
WHERE postcode <> '' AND address_key <> '' AND inspectiondate IS NOT NULL AND tfarea > 0
QUALIFY row_number() OVER (PARTITION BY postcode, address_key
                           ORDER BY inspectiondate DESC, lodgementdate DESC NULLS LAST, certificate_id DESC) = 1
