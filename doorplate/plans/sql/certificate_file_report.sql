WITH checked AS (
    SELECT file_name, header_id, file_name LIKE 'certificates-%.csv' AND file_name NOT LIKE '%/%' AS wanted,
           [name FOR name IN ['address1', 'address2', 'address3', 'address', 'postcode', 'property_type',
                              'inspection_date', 'lodgement_date', 'total_floor_area', 'number_habitable_rooms']
            IF NOT list_contains(names, name)] AS missing
    FROM certificate_headers
)
SELECT file_name, CASE WHEN NOT wanted THEN 'ignored' WHEN missing = [] THEN 'read' ELSE 'skipped' END AS status,
       CASE WHEN wanted AND missing <> [] THEN array_to_string(missing, ',') END AS missing_columns,
       CASE WHEN wanted THEN count(*) FILTER (line_id > header_id AND line_text <> '') END AS data_lines
FROM checked JOIN certificate_csv USING (file_name)
GROUP BY file_name, wanted, missing
