WITH located AS (
    SELECT transaction_uid, dateoftransfer, priceper, tfarea, easting::HUGEINT AS x, northing::HUGEINT AS y
    FROM priced_sales JOIN postcode_directory USING (postcode)
    WHERE priceper IS NOT NULL AND easting IS NOT NULL AND northing IS NOT NULL
), valued AS (
    SELECT s.transaction_uid, count(*) AS found, median(o.priceper) AS median_priceper
    FROM located s JOIN located o ON o.x BETWEEN s.x - 250 AND s.x + 250
    WHERE (s.x - o.x) * (s.x - o.x) + (s.y - o.y) * (s.y - o.y) <= 250 * 250
      AND s.dateoftransfer - o.dateoftransfer BETWEEN 1 AND 365
    GROUP BY ALL
)
SELECT transaction_uid, coalesce(found, 0) AS comparables, median_priceper, median_priceper * tfarea AS estimated_price
FROM located LEFT JOIN valued USING (transaction_uid)
