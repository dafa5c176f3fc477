SELECT * EXCLUDE (certificate_id) FROM clean_certificates
