SELECT setting, s.sale_year, count(*) AS total, count(certificate_id) AS matched,
       count(certificate_id) FILTER (reasons = '' OR setting = 'no_bounds') AS published,
       median(priceper) FILTER ((reasons = '' OR setting = 'no_bounds') AND isfinite(priceper)) AS median_priceper
FROM clean_sales s
JOIN common_postcodes USING (postcode)
LEFT JOIN measured_sales(link_first_tier := link_sales_to_certificates) m USING (transaction_uid)
JOIN (VALUES ('default'), ('with_additional'), ('with_other'), ('later_cutoff'), ('no_blank_postcode'), ('no_bounds'))
     settings (setting)
  ON (s.categorytype <> 'B' OR setting = 'with_additional')
 AND (s.propertytype <> 'O' OR setting = 'with_other')
 AND s.dateoftransfer < CASE setting WHEN 'later_cutoff' THEN DATE '2027-01-01' ELSE DATE '2026-04-01' END
 AND (s.postcode <> '' OR setting <> 'no_blank_postcode')
GROUP BY ALL
