WITH levels AS (
    SELECT district, year(dateoftransfer) * 4 + quarter(dateoftransfer) AS q, avg(ln(priceper)) AS level
    FROM priced_sales
    WHERE priceper > 0
    GROUP BY GROUPING SETS ((district, q), (q))
), growth AS (
    SELECT a.district, a.q, a.level - b.level AS rate
    FROM levels a JOIN levels b ON a.district IS NOT DISTINCT FROM b.district AND a.q = b.q + 4
)
SELECT d.district, (d.q - n.q)::INT AS lag_quarters, count(*) AS quarters,
       CASE WHEN count(*) >= 8 THEN nullif(corr(d.rate, n.rate), 'NaN'::DOUBLE) END AS r
FROM growth d JOIN growth n ON d.q - n.q BETWEEN -8 AND 8
WHERE d.district IS NOT NULL AND n.district IS NULL
GROUP BY ALL
