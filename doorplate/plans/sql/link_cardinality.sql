WITH counts AS (
    SELECT transaction_uid, sale_year, propertytype, count(certificate_id) AS n
    FROM clean_sales LEFT JOIN link_first_tier USING (transaction_uid)
    GROUP BY ALL
)
SELECT sale_year, propertytype, count(*) FILTER (n = 0) AS unlinked, count(*) FILTER (n = 1) AS one_to_one,
       count(*) FILTER (n > 1) AS one_to_many, sum(n)::BIGINT AS links, max(n) AS most_links
FROM counts
GROUP BY ALL
