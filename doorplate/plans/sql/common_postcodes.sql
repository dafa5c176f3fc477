SELECT postcode FROM clean_sales INTERSECT SELECT postcode FROM clean_certificates
