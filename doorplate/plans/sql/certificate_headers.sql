-- The names in the header of each certificate file.
SELECT file_name, header_id, fields AS names FROM csv_fields(csv_lines := certificate_first_lines)
