SELECT transaction_uid, min(transaction_uid) OVER content AS kept_uid, count(*) OVER content AS copies
FROM price_paid
WINDOW content AS (PARTITION BY price, date_of_transfer, postcode, property_type, old_new, duration, paon, saon, street,
                                locality, town_city, district, county, category_type, record_status)
QUALIFY transaction_uid <> kept_uid
