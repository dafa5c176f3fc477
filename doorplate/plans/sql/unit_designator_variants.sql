WITH edits (edit, old, new) AS (
    VALUES ('flat_to_apartment', 'FLAT ', 'APARTMENT '), ('apartment_to_flat', 'APARTMENT ', 'FLAT '),
           ('apartment_to_unit', 'APARTMENT ', 'UNIT '), ('loft_to_flat', 'LOFT ', 'FLAT '),
           ('drop_flat', 'FLAT ', ''), ('drop_apartment', 'APARTMENT ', ''), ('drop_unit', 'UNIT ', ''),
           ('add_flat', NULL, 'FLAT '), ('add_apartment', NULL, 'APARTMENT '), ('add_unit', NULL, 'UNIT ')
)
SELECT transaction_uid, edit, coalesce(replace(saon, old, new), new || saon) AS variant
FROM clean_sales JOIN edits ON coalesce(contains(saon, old), regexp_matches(saon, '^\p{Nd}'))
