WITH RECURSIVE covers AS (
    SELECT list(DISTINCT rule_id) AS rules FROM rule_table_hits GROUP BY transaction_uid
), offers AS (
    SELECT rules, unnest(rules) AS rule_id FROM covers
), picks AS (
    SELECT []::BIGINT[] AS picked, 0::BIGINT AS new_sales
    UNION ALL
    (SELECT list_append(picked, rule_id), count(*)
     FROM picks JOIN offers ON NOT list_has_any(rules, picked)
     GROUP BY picked, rule_id
     QUALIFY row_number() OVER (ORDER BY count(*) DESC, rule_id) = 1)
)
SELECT len(picked)::INT AS pick_no, picked[-1] AS rule_id, new_sales,
       sum(new_sales) OVER (ORDER BY len(picked))::BIGINT AS covered_sales
FROM picks
WHERE len(picked) > 0
