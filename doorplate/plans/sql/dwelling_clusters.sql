-- Every pair takes the smallest label among the pairs that share its sale or certificate, until none changes.
WITH RECURSIVE labels AS (
    SELECT DISTINCT transaction_uid, certificate_id, certificate_id AS label, true AS moving FROM rule_table_hits
    UNION ALL
    SELECT transaction_uid, certificate_id, lowest, bool_or(lowest < label) OVER ()
    FROM (SELECT *, min(by_sale) OVER (PARTITION BY certificate_id) AS lowest
          FROM (SELECT *, min(label) OVER (PARTITION BY transaction_uid) AS by_sale FROM labels WHERE moving))
), records AS (
    SELECT 'certificate' AS side, certificate_id::VARCHAR AS record_id, label AS dwelling_id
    FROM labels WHERE NOT moving
    UNION
    SELECT 'sale', transaction_uid, label FROM labels WHERE NOT moving
)
SELECT *, count(*) FILTER (side = 'sale') OVER (PARTITION BY dwelling_id) AS sale_count,
       count(*) FILTER (side = 'certificate') OVER (PARTITION BY dwelling_id) AS certificate_count
FROM records
