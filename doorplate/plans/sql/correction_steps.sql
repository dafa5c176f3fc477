-- The value of each field just before and just after each correction that targets it.
WITH RECURSIVE fields AS (
    SELECT 'sale' AS side, transaction_uid::VARCHAR AS record_id, postcode,
           unnest(['saon', 'paon']) AS target_field, unnest([saon, paon]) AS value
    FROM clean_sales
    UNION ALL
    SELECT 'certificate', certificate_id::VARCHAR, postcode,
           unnest(['add', 'add1', 'add2', 'add3']), unnest([add, add1, add2, add3])
    FROM clean_certificates
), edits AS (
    SELECT *, row_number() OVER (PARTITION BY postcode, target_field ORDER BY from_rule, correction_id) AS step
    FROM address_corrections
), steps AS (
    SELECT side, record_id, postcode, target_field, 0::BIGINT AS step, NULL::BIGINT AS correction_id,
           NULL::INT AS from_rule, value AS old_value, value AS new_value
    FROM fields
    UNION ALL
    SELECT side, record_id, s.postcode, s.target_field, e.step, e.correction_id, e.from_rule, new_value,
           CASE WHEN find_pattern = '' THEN new_value
                ELSE regexp_replace(new_value, find_pattern, replace(replacement, '\', '\\'), 'g') END
    FROM steps s JOIN edits e ON e.postcode = s.postcode AND e.target_field = s.target_field AND e.step = s.step + 1
)
SELECT * FROM steps WHERE step > 0
