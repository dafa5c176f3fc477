SELECT transaction_uid, certificate_id, postcode,
       CASE WHEN old.rule_no IS NULL THEN 'gained' WHEN new.rule_no IS NULL THEN 'lost' ELSE 'moved' END AS change,
       old.rule_no AS old_rule, new.rule_no AS new_rule
FROM link_sales_to_certificates(address_dictionary := empty_dictionary, address_corrections := empty_corrections) old
FULL JOIN link_sales_to_certificates new USING (transaction_uid, certificate_id)
JOIN clean_sales USING (transaction_uid)
WHERE old.rule_no IS DISTINCT FROM new.rule_no
