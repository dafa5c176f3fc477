WITH accepted AS (
    SELECT transaction_uid, certificate_id, min(rule_no) AS rule_no, tier
    FROM sale_rule_keys JOIN certificate_rule_keys USING (postcode, entry, key)
    GROUP BY ALL
)
SELECT * FROM accepted QUALIFY tier = min(tier) OVER (PARTITION BY transaction_uid)
