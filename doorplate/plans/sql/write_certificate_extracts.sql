SELECT * EXCLUDE (line_id, file_name, suffix, bad_values), suffix FROM read_certificate_files
