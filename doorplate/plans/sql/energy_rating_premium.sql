WITH ratings AS (
    SELECT DISTINCT certificate_id, if(regexp_full_match(energy_rating, '[A-G]'), energy_rating, 'unknown') AS rating
    FROM certificates
), relative_prices AS (
    SELECT propertytype, rating, priceper / exp(avg(ln(priceper)) OVER cell) AS relative_price
    FROM priced_sales JOIN ratings USING (certificate_id)
    WHERE priceper > 0
    WINDOW cell AS (PARTITION BY county, district, sale_year, propertytype)
    QUALIFY count(*) OVER cell > 1
)
SELECT propertytype, rating, count(*) AS sale_count, exp(avg(ln(relative_price))) AS premium
FROM relative_prices
GROUP BY ALL
