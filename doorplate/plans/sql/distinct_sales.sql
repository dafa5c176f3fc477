-- Each raw sale once, under its smallest id.
SELECT min(transaction_uid) AS transaction_uid, * EXCLUDE (transaction_uid) FROM price_paid GROUP BY ALL
