WITH flagged AS (
    SELECT date_trunc('month', dateoftransfer)::DATE AS month_start, propertytype,
           transaction_uid IN (SELECT transaction_uid FROM link_first_tier) AS hit
    FROM clean_sales JOIN common_postcodes USING (postcode)
)
SELECT month_start, propertytype, count(*) AS total, count(*) FILTER (hit) AS linked, linked / total * 100 AS pct
FROM flagged
GROUP BY month_start, propertytype
