WITH options AS (
    SELECT transaction_uid, year(dateoftransfer)::INT AS sale_year, c.certificate_id, tfarea,
           c.certificate_id = chosen.certificate_id AS standard, unnest(['nearest', 'latest', 'earliest']) AS policy,
           unnest([abs(inspection_gap), -inspection_gap, inspection_gap]) AS cost
    FROM link_candidates c JOIN choose_certificate chosen USING (transaction_uid)
    WHERE c.candidates > 1 AND chosen.certificate_id IS NOT NULL AND tfarea > 0 AND inspection_gap IS NOT NULL
), picks AS (
    SELECT *, max(tfarea) FILTER (standard) OVER (PARTITION BY transaction_uid) AS standard_area
    FROM options
    QUALIFY row_number() OVER (PARTITION BY transaction_uid, policy ORDER BY cost, NOT standard, certificate_id) = 1
)
SELECT policy, sale_year, count(*) AS sale_count, count(*) FILTER (NOT standard) AS changed,
       avg(CASE WHEN standard THEN 0 ELSE abs(tfarea - standard_area) END) AS mean_area_shift
FROM picks
GROUP BY ALL
