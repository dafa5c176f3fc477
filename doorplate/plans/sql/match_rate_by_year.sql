SELECT s.sale_year, coalesce(s.propertytype, 'Overall') AS propertytype, count(*) AS total,
       count(certificate_id) AS matched, count(certificate_id) / count(*) * 100 AS pct
FROM clean_sales s
JOIN common_postcodes USING (postcode)
LEFT JOIN measured_sales(link_first_tier := link_sales_to_certificates) m USING (transaction_uid)
GROUP BY GROUPING SETS ((s.sale_year, s.propertytype), (s.sale_year))
