WITH daily AS (
    SELECT * FROM clean_sales
    WHERE price > 0 AND postcode <> '' AND paon <> ''
    QUALIFY row_number() OVER (PARTITION BY postcode, paon, saon, street, dateoftransfer ORDER BY transaction_uid) = 1
)
SELECT transaction_uid, lag(transaction_uid) OVER home AS previous_uid, county, dateoftransfer,
       lag(dateoftransfer) OVER home AS previous_date, price, lag(price) OVER home AS previous_price,
       (dateoftransfer - previous_date)::INT AS days_held, price / previous_price AS price_ratio
FROM daily
WINDOW home AS (PARTITION BY postcode, paon, saon, street ORDER BY dateoftransfer)
QUALIFY previous_uid IS NOT NULL
