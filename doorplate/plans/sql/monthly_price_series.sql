WITH sales AS (
    SELECT county, date_trunc('month', dateoftransfer)::DATE AS sold, priceper
    FROM priced_sales
    WHERE priceper IS NOT NULL
), months AS (
    SELECT county, unnest(generate_series(min(sold), max(sold), INTERVAL 1 MONTH))::DATE AS month_start
    FROM sales
    GROUP BY county
), medians AS (
    SELECT m.county, month_start, count(*) FILTER (sold = month_start) AS sale_count,
           median(priceper) FILTER (sold = month_start) AS median_priceper, median(priceper) AS trailing_median
    FROM months m
    LEFT JOIN sales s ON s.county = m.county AND sold BETWEEN month_start - INTERVAL 11 MONTH AND month_start
    GROUP BY ALL
)
SELECT *, trailing_median / nullif(lag(trailing_median, 12) OVER (PARTITION BY county ORDER BY month_start), 0)
              AS annual_ratio
FROM medians
