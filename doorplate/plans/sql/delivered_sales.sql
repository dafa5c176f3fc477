-- The lines of the delivered sales file in the raw layout, with the line as their id.
SELECT line_id AS transaction_uid, * EXCLUDE (line_id, transaction_uid, problem) FROM read_sales_file
