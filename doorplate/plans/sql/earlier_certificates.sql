-- The raw certificates that were known before the new release.
SELECT * FROM certificates WHERE lodgement_date IS NULL OR lodgement_date < DATE '2025-01-01'
