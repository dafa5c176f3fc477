SELECT * FROM clean_certificates
UNION ALL
SELECT * FROM standardised_certificates(certificates := archived_certificates)
