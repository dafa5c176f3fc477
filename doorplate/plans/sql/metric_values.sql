-- The finite metrics of each sale, before and after the quality filter.
WITH staged AS (
    SELECT 'before' AS stage, * EXCLUDE (reasons) FROM measured_sales UNION ALL SELECT 'after', * FROM priced_sales
), long AS (
    SELECT stage, transaction_uid, unnest(['numberrooms', 'floorper', 'priceper', 'tfarea']) AS metric,
           unnest([numberrooms, floorper, priceper, tfarea]) AS raw
    FROM staged
)
SELECT * EXCLUDE (raw), CASE WHEN isfinite(raw) THEN raw END AS value FROM long
