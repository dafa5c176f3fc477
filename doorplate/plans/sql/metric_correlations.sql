WITH cells AS (
    SELECT stage, unnest(['numberrooms', 'numberrooms', 'numberrooms', 'floorper', 'floorper', 'priceper']) AS metric_a,
           unnest(['floorper', 'priceper', 'tfarea', 'priceper', 'tfarea', 'tfarea']) AS metric_b
    FROM (VALUES ('before'), ('after')) stages (stage)
), pairs AS (
    SELECT stage, a.metric AS metric_a, b.metric AS metric_b, a.value AS x, b.value AS y
    FROM metric_values a JOIN metric_values b USING (stage, transaction_uid)
)
SELECT stage, metric_a, metric_b, count(x + y) AS n, nullif(corr(x, y), 'NaN'::DOUBLE) AS r
FROM cells LEFT JOIN pairs USING (stage, metric_a, metric_b)
GROUP BY ALL
