-- Every pair that each rule of match_rules hits, whatever its tier.
WITH sold AS (
    SELECT transaction_uid, postcode, rule_id, tier, swap_from, swap_to, drop_chars,
           coalesce(array_to_string([CASE piece WHEN 'saon' THEN saon WHEN 'paon' THEN paon WHEN 'street' THEN street
                                                WHEN 'locality' THEN locality WHEN 'towncity' THEN towncity
                                                WHEN 'paon_head' THEN paon_head WHEN 'paon_tail' THEN paon_tail
                                                ELSE piece END FOR piece IN sale_key], ''), '') AS text
    FROM clean_sales
    JOIN parse_sale_addresses USING (transaction_uid)
    JOIN match_rules ON coalesce(has_unit = (saon <> '') AND sale_is_flat = (propertytype = 'F'), true)
), certified AS (
    SELECT certificate_id, postcode, rule_id,
           translate(coalesce(array_to_string([CASE piece WHEN 'add' THEN add WHEN 'add1' THEN add1
                                                          WHEN 'add2' THEN add2 WHEN 'add3' THEN add3
                                                          ELSE piece END FOR piece IN certificate_key], ''), ''),
                     drop_chars, '') AS key
    FROM clean_certificates
    JOIN match_rules ON coalesce(certificate_is_flat = (propertytype IN ('Flat', 'Maisonette')), true)
), sale_keys AS (
    SELECT *, translate(CASE WHEN swap_from <> '' THEN replace(text, swap_from, coalesce(swap_to, '')) ELSE text END,
                        drop_chars, '') AS key
    FROM sold
)
SELECT transaction_uid, certificate_id, rule_id, tier FROM sale_keys JOIN certified USING (postcode, rule_id, key)
