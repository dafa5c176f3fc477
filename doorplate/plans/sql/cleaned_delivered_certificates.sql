SELECT * FROM standardised_certificates(certificates := delivered_certificates)
