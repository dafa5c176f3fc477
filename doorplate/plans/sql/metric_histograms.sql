WITH ranged AS (
    SELECT *, min(value) OVER (PARTITION BY stage, metric) AS low, max(value) OVER (PARTITION BY stage, metric) AS high
    FROM metric_values
    WHERE value IS NOT NULL
)
SELECT stage, metric,
       CASE WHEN high = low THEN 0 ELSE least(floor(((value - low) * 30) / (high - low)), 29) END::INT AS bucket,
       low, high, count(*) AS records
FROM ranged
GROUP BY ALL
