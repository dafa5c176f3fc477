WITH by_inspection AS (
    SELECT * FROM link_candidates
    WHERE tfarea > 0 AND inspection_gap IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY transaction_uid ORDER BY inspection_gap > 0, abs(inspection_gap)) = 1
), by_lodgement AS (
    SELECT * FROM by_inspection QUALIFY rank() OVER (PARTITION BY transaction_uid ORDER BY abs(lodgement_gap)) = 1
), sized AS (
    SELECT *, bool_and(numberrooms IS NOT NULL) OVER (PARTITION BY transaction_uid) AS rooms_known FROM by_lodgement
), by_size AS (
    SELECT * FROM sized
    QUALIFY rank() OVER (PARTITION BY transaction_uid ORDER BY if(rooms_known, numberrooms, tfarea) DESC) = 1
), decisions (step, transaction_uid, certificate_id, candidates, outcome) AS (
    SELECT 1, transaction_uid, certificate_id, candidates, 'single' FROM link_candidates WHERE candidates = 1
    UNION ALL
    SELECT 2, transaction_uid, certificate_id, candidates, 'inspection' FROM by_inspection
    QUALIFY count(*) OVER (PARTITION BY transaction_uid) = 1
    UNION ALL
    SELECT 3, transaction_uid, NULL, candidates, 'no_lodgement' FROM by_inspection WHERE lodgement_gap IS NULL
    UNION ALL
    SELECT 4, transaction_uid, certificate_id, candidates, 'lodgement' FROM by_lodgement
    QUALIFY count(*) OVER (PARTITION BY transaction_uid) = 1
    UNION ALL
    SELECT 5, transaction_uid, certificate_id, candidates, if(rooms_known, 'rooms', 'area') FROM by_size
    QUALIFY count(*) OVER (PARTITION BY transaction_uid) = 1
    UNION ALL
    SELECT 6, transaction_uid, certificate_id, candidates, 'order' FROM by_size
    QUALIFY row_number() OVER (PARTITION BY transaction_uid ORDER BY lodgement_gap, tfarea, certificate_id) = 1
    UNION ALL
    SELECT 7, transaction_uid, NULL, candidates, 'unusable' FROM link_candidates
)
SELECT * EXCLUDE (step) FROM decisions QUALIFY row_number() OVER (PARTITION BY transaction_uid ORDER BY step) = 1
