WITH verdicts AS (
    SELECT transaction_uid, certificate_id, same_dwelling
    FROM reviewed_pairs JOIN clean_sales USING (transaction_uid) JOIN clean_certificates USING (certificate_id)
    WHERE same_dwelling IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_uid, certificate_id
                               ORDER BY reviewed_on DESC, review_id DESC) = 1
)
SELECT rule_id, count(same_dwelling) AS reviewed_hits, count(*) FILTER (same_dwelling) AS confirmed,
       confirmed / nullif(reviewed_hits, 0) AS hit_precision,
       confirmed / (SELECT nullif(count(*), 0) FROM verdicts WHERE same_dwelling) AS hit_recall
FROM verdicts JOIN rule_table_hits USING (transaction_uid, certificate_id) RIGHT JOIN match_rules USING (rule_id)
GROUP BY rule_id
