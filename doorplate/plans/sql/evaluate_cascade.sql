WITH listed AS (
    SELECT transaction_uid, certificate_id,
           arg_max(same_dwelling, (reviewed_on, review_id)) FILTER (same_dwelling IS NOT NULL) AS verdict
    FROM reviewed_searches JOIN clean_sales USING (transaction_uid) JOIN clean_certificates USING (certificate_id)
    GROUP BY ALL
), judged AS (
    SELECT transaction_uid, tier AS link_tier, verdict
    FROM link_sales_to_certificates LEFT JOIN listed USING (transaction_uid, certificate_id)
    WHERE transaction_uid IN (SELECT transaction_uid FROM reviewed_searches)
      AND (verdict IS NOT NULL OR listed.certificate_id IS NULL)
)
SELECT tier, count(link_tier) AS links, count(*) FILTER (verdict) AS right_links,
       count(DISTINCT transaction_uid) FILTER (verdict) AS found_sales,
       right_links / nullif(links, 0) AS link_precision,
       found_sales / (SELECT nullif(count(DISTINCT transaction_uid), 0) FROM listed WHERE verdict) AS sale_recall
FROM (SELECT DISTINCT tier FROM standard_rules) LEFT JOIN judged ON link_tier <= tier
GROUP BY tier
