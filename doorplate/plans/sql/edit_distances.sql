-- Adds to text_pairs the distance of a and b in code points. levenshtein counts bytes, so each distinct
-- character of a pair is first given a one-byte stand-in.
WITH lettered AS (
    SELECT *, regexp_extract_all(a, '(?s).') AS left_letters, regexp_extract_all(b, '(?s).') AS right_letters,
           list_distinct(left_letters || right_letters) AS alphabet
    FROM text_pairs
    WHERE abs(length(a) - length(b)) <= 2
)
SELECT *, levenshtein(array_to_string([chr(list_position(alphabet, letter)) FOR letter IN left_letters], ''),
                      array_to_string([chr(list_position(alphabet, letter)) FOR letter IN right_letters], ''))::INT
              AS distance
FROM lettered
