WITH records AS (
    SELECT postcode, NULL AS add2 FROM clean_sales UNION ALL SELECT postcode, add2 FROM clean_certificates
)
SELECT postcode, count(*) - count(add2) AS sale_count, count(add2) AS certificate_count,
       sale_count * certificate_count AS possible_pairs,
       CASE WHEN possible_pairs > 0 THEN 'both' WHEN sale_count > 0 THEN 'sales_only' ELSE 'certificates_only' END
           AS presence,
       count(DISTINCT add2) AS distinct_add2, distinct_add2 = 1 AS unambiguous
FROM records
GROUP BY postcode
