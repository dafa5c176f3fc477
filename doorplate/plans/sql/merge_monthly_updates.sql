WITH deciding AS (
    SELECT * FROM price_paid_updates
    WHERE record_status IN ('A', 'C', 'D')
    QUALIFY row_number() OVER (PARTITION BY transaction_uid ORDER BY published_at DESC, update_id DESC) = 1
)
SELECT *, NULL::BIGINT AS update_id FROM price_paid WHERE transaction_uid NOT IN (SELECT transaction_uid FROM deciding)
UNION ALL BY NAME
SELECT * EXCLUDE (published_at) FROM deciding WHERE record_status <> 'D'
