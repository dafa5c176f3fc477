WITH areas AS (
    SELECT sale_year, small_area, count(*) AS sale_count, count(DISTINCT postcode) AS postcode_count,
           (quantile_disc(priceper, 0.5) - quantile_disc(-priceper, 0.5)) / 2 AS median_priceper
    FROM priced_sales LEFT JOIN postcode_directory USING (postcode)
    WHERE priceper IS NOT NULL
    GROUP BY ALL
)
SELECT *, CASE WHEN small_area IS NOT NULL
               THEN rank() OVER (PARTITION BY sale_year, small_area IS NULL ORDER BY median_priceper DESC) END
              AS price_rank
FROM areas
