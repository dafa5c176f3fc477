WITH winning AS (
    SELECT * FROM rule_table_hits QUALIFY tier = min(tier) OVER (PARTITION BY transaction_uid)
)
SELECT transaction_uid, certificate_id, min(rule_id) AS rule_id, tier FROM winning GROUP BY ALL
