SELECT coalesce(o.transaction_uid, n.transaction_uid) AS transaction_uid,
       CASE WHEN o.transaction_uid IS NULL THEN 'insert' WHEN n.transaction_uid IS NULL THEN 'delete' ELSE 'update' END
           AS change,
       n.certificate_id, n.price, n.priceper, o.priceper AS old_priceper
FROM priced_sales o FULL JOIN priced_sales(price_paid := updated_sales) n ON o.transaction_uid = n.transaction_uid
WHERE o IS DISTINCT FROM n
