WITH numbered AS (
    SELECT transaction_uid, certificate_id, rule_no, tier,
           trim(regexp_replace(saon || ' ' || paon, '[^0-9]+', ' ', 'g')) AS address_numbers
    FROM link_sales_to_certificates JOIN clean_sales USING (transaction_uid)
), contests AS (
    SELECT certificate_id, count(DISTINCT address_numbers) AS claims, min(tier) AS tier
    FROM numbered GROUP BY certificate_id HAVING claims >= 2
), leaders AS (
    SELECT certificate_id, claims, list(DISTINCT address_numbers) AS numbers
    FROM contests JOIN numbered USING (certificate_id, tier) GROUP BY ALL
), prices AS (
    SELECT transaction_uid, certificate_id, true AS kept FROM fully_priced_sales
)
SELECT transaction_uid, certificate_id, rule_no, tier, address_numbers, claims,
       CASE WHEN numbers = [address_numbers] THEN 'leading'
            WHEN list_contains(numbers, address_numbers) THEN 'tied' ELSE 'outranked' END AS standing,
       kept IS NOT NULL AS published
FROM numbered JOIN leaders USING (certificate_id) LEFT JOIN prices USING (transaction_uid, certificate_id)
