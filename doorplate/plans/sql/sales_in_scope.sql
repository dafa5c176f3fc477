SELECT * FROM price_paid
WHERE property_type <> 'O' AND category_type <> 'B' AND date_of_transfer < TIMESTAMP '2026-04-01'
