-- Every certificate as the rules of each epoch see it.
WITH corrected AS (
    SELECT c.certificate_id, c.postcode, propertytype, d.add1 AS respelled_add1, e.first_rule, e.last_rule,
           coalesce(f.add, c.add) AS add, coalesce(f.add1, c.add1) AS add1,
           coalesce(f.add2, c.add2) AS add2, coalesce(f.add3, c.add3) AS add3
    FROM clean_certificates c
    JOIN correction_epochs e ON e.first_rule <= 251
    LEFT JOIN apply_address_dictionary d ON d.certificate_id = c.certificate_id
    LEFT JOIN corrected_fields f
        ON side = 'certificate' AND record_id = c.certificate_id::VARCHAR AND f.first_rule = e.first_rule
)
SELECT *, count(DISTINCT add2) OVER (PARTITION BY postcode, first_rule) = 1 AS one_second_line FROM corrected
