-- The ranges of rules within which no further correction switches on.
WITH starts AS (
    SELECT unnest([1, 120]) AS first_rule UNION SELECT greatest(from_rule, 120) FROM address_corrections
)
SELECT first_rule, lead(first_rule - 1, 1, 2147483647) OVER (ORDER BY first_rule) AS last_rule FROM starts
