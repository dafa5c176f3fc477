-- Adds to csv_lines the list of its trimmed, unquoted fields, with null for missing ones.
SELECT *, [nullif(nullif(trim(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END,
                              ' ' || chr(9)), ''), 'NA')
           FOR field IN regexp_extract_all(',' || line_text, ',[ \t]*("(?:[^"]|"")*"|[^,]*)', 1)] AS fields
FROM csv_lines
