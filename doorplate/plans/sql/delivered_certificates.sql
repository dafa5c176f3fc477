-- The distinct certificates of the delivered files, numbered, in the raw layout.
WITH firsts AS (
    SELECT min((file_name, line_id)) AS place, * EXCLUDE (line_id, file_name, suffix, bad_values)
    FROM read_certificate_files
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY lodgement_date NULLS LAST, total_floor_area NULLS LAST, place) AS certificate_id,
       * EXCLUDE (place)
FROM firsts
