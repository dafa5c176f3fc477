WITH ranged AS (
    SELECT *, min(value) OVER (PARTITION BY stage, metric) AS low, max(value) OVER (PARTITION BY stage, metric) AS high
    FROM metric_values(link_first_tier := link_sales_to_certificates)
    WHERE value IS NOT NULL
), bucketed AS (
    SELECT *, list_position(['numberrooms', 'floorper', 'priceper', 'tfarea'], metric) AS place,
           CASE WHEN high = low THEN 0 ELSE least(floor(((value - low) * 30) / (high - low)), 29) END::INT AS bucket
    FROM ranged
), points AS (
    SELECT stage, a.metric AS metric_a, b.metric AS metric_b, a.bucket AS bucket_a, b.bucket AS bucket_b,
           a.low AS low_a, a.high AS high_a, b.low AS low_b, b.high AS high_b,
           nullif(corr(a.value, b.value) OVER (PARTITION BY stage, a.metric, b.metric), 'NaN'::DOUBLE) AS r
    FROM bucketed a JOIN bucketed b USING (stage, transaction_uid)
    WHERE a.place <= b.place
)
SELECT stage, metric_a, metric_b, bucket_a, bucket_b, count(*) AS records, low_a, high_a, low_b, high_b, r
FROM points
GROUP BY ALL
