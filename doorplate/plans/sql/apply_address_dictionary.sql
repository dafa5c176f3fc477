WITH RECURSIVE first_entries AS (
    SELECT postcode, nullif(add1, '') AS pattern, replace(coalesce(street, ''), '\', '\\') AS replacement,
           count(*) OVER (PARTITION BY postcode) AS entries
    FROM load_address_dictionary
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY postcode)
), passes AS (
    SELECT certificate_id, postcode, add1 AS original, add1 AS line, pattern, replacement, entries, 0 AS done
    FROM clean_certificates JOIN first_entries USING (postcode)
    UNION ALL
    SELECT * REPLACE (coalesce(regexp_replace(line, pattern, replacement, 'g'), line) AS line, done + 1 AS done)
    FROM passes
    WHERE done < entries
)
SELECT certificate_id, postcode, line AS add1, line <> original AS changed, entries FROM passes WHERE done = entries
