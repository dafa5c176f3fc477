WITH daily AS (
    SELECT c.*, full_key
    FROM clean_certificates c JOIN parse_certificate_addresses USING (certificate_id)
    WHERE inspectiondate IS NOT NULL AND tfarea BETWEEN 10 AND 1000 AND c.postcode <> '' AND full_key <> ''
    QUALIFY row_number() OVER (PARTITION BY c.postcode, full_key, inspectiondate
                               ORDER BY lodgementdate DESC NULLS LAST, certificate_id DESC) = 1
)
SELECT certificate_id, lag(certificate_id) OVER home AS previous_id, postcode, inspectiondate,
       lag(inspectiondate) OVER home AS previous_date, tfarea, lag(tfarea) OVER home AS previous_area,
       tfarea / previous_area AS area_ratio
FROM daily
WINDOW home AS (PARTITION BY postcode, full_key ORDER BY inspectiondate)
QUALIFY 10 * abs(tfarea - previous_area) > previous_area
