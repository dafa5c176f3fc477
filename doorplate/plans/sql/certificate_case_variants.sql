SELECT certificate_id, min(certificate_id) OVER content AS first_id, count(*) OVER content AS variants, postcode
FROM clean_certificates
WINDOW content AS (PARTITION BY add1, add2, add3, add, postcode, propertytype, inspectiondate, lodgementdate, tfarea,
                                numberrooms)
QUALIFY variants > 1
