SELECT CASE grouping(county, district) WHEN 0 THEN 'district' WHEN 1 THEN 'county' ELSE 'country' END AS area_level,
       county, district, sale_year, count(*) AS sale_count, avg(priceper) AS mean_priceper,
       sum(price) / sum(tfarea) AS weighted_priceper, quantile_cont(priceper, 0.25) AS p25,
       quantile_cont(priceper, 0.5) AS p50, quantile_cont(priceper, 0.75) AS p75
FROM priced_sales
WHERE priceper IS NOT NULL
GROUP BY sale_year, ROLLUP (county, district)
