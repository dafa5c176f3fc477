SELECT certificate_id, lodgementdate, tfarea,
       row_number() OVER (ORDER BY lodgementdate NULLS LAST, tfarea NULLS LAST, certificate_id) AS id
FROM clean_certificates
