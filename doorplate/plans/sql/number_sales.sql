SELECT transaction_uid, s.postcode,
       row_number() OVER (ORDER BY raw.postcode NULLS LAST, transaction_uid) AS transactionid
FROM clean_sales s JOIN price_paid raw USING (transaction_uid)
