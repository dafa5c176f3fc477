SELECT * FROM standardised_certificates(certificates := distinct_certificates)
