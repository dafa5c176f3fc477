-- Every sale as the rules of each epoch see it.
SELECT transaction_uid, postcode, propertytype, street, locality, s.saon <> '' AS registered_with_unit,
       coalesce(f.saon, s.saon) AS saon, coalesce(f.paon, s.paon) AS paon, e.first_rule, e.last_rule
FROM clean_sales s
JOIN correction_epochs e ON e.first_rule <= 251
LEFT JOIN corrected_fields f ON side = 'sale' AND record_id = transaction_uid::VARCHAR AND f.first_rule = e.first_rule
