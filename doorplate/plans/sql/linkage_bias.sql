WITH flagged AS (
    SELECT sale_year, price, transaction_uid IN (SELECT transaction_uid FROM link_first_tier) AS hit
    FROM clean_sales
    WHERE price IS NOT NULL
), shares AS (
    SELECT *, count(*) FILTER (hit) OVER up_to / nullif(count(*) FILTER (hit) OVER whole, 0)
            - count(*) FILTER (NOT hit) OVER up_to / nullif(count(*) FILTER (NOT hit) OVER whole, 0) AS gap
    FROM flagged
    WINDOW whole AS (PARTITION BY sale_year), up_to AS (PARTITION BY sale_year ORDER BY price)
)
SELECT sale_year, count(*) FILTER (hit) AS linked, count(*) FILTER (NOT hit) AS unlinked,
       median(price::DOUBLE) FILTER (hit) AS linked_median, median(price::DOUBLE) FILTER (NOT hit) AS unlinked_median,
       max(abs(gap)) AS ks_distance
FROM shares
GROUP BY sale_year
