SELECT postcode, a AS spelling, b AS street, distance, certificate_count,
       postcode IN (SELECT postcode FROM load_address_dictionary) AS postcode_listed
FROM edit_distances(text_pairs := spelling_pairs)
WHERE distance <= 2
QUALIFY count(*) OVER (PARTITION BY postcode, a) = 1 AND distance > 0
