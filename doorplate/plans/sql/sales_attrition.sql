WITH fates AS (
    SELECT year(date_of_transfer)::INT AS sale_year,
           CASE WHEN transaction_uid IN (SELECT transaction_uid FROM duplicate_sales) THEN 'duplicate'
                WHEN coalesce(property_type, 'O') = 'O' THEN 'type'
                WHEN coalesce(category_type, 'B') = 'B' THEN 'category'
                WHEN date_of_transfer IS NULL OR date_of_transfer >= TIMESTAMP '2026-04-01' THEN 'date'
                WHEN coalesce(postcode, '') NOT IN (SELECT postcode FROM clean_certificates) THEN 'postcode'
                WHEN transaction_uid NOT IN (SELECT transaction_uid FROM link_first_tier) THEN 'unlinked'
                WHEN transaction_uid NOT IN (SELECT transaction_uid FROM measured_sales) THEN 'no_choice'
                WHEN transaction_uid NOT IN (SELECT transaction_uid FROM priced_sales) THEN 'quality'
                ELSE 'kept' END AS fate
    FROM price_paid
)
SELECT sale_year, fate, count(*) AS records FROM fates GROUP BY ALL
