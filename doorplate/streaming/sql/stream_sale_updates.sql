SELECT district, year(date_of_transfer)::INT AS sale_year, count(*) AS sale_count,
       coalesce(sum(price), 0)::BIGINT AS total_price
FROM merge_monthly_updates
GROUP BY ALL
