SELECT * FROM distinct_sales
WHERE property_type IS NOT NULL AND category_type IS NOT NULL AND date_of_transfer IS NOT NULL
