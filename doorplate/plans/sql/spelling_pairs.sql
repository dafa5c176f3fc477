-- Each recurring street spelling with each street sold in its postcode.
WITH spellings AS (
    SELECT postcode, regexp_extract(add1, '(?s)^[0-9]+[A-Z]?,? +([^ ].*)', 1) AS a, count(*) AS certificate_count
    FROM clean_certificates
    GROUP BY ALL
)
SELECT DISTINCT postcode, a, street AS b, certificate_count
FROM spellings JOIN clean_sales USING (postcode)
WHERE postcode <> '' AND a <> '' AND street <> '' AND certificate_count >= 2
