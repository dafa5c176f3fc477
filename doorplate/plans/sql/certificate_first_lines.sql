-- The first line of each certificate file, without a byte-order mark.
SELECT file_name, min(line_id) AS header_id, regexp_replace(arg_min(line_text, line_id), '^\x{FEFF}', '') AS line_text
FROM certificate_csv
GROUP BY file_name
