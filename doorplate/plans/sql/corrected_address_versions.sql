WITH per_rule AS (
    SELECT side, record_id, target_field, from_rule,
           arg_min(old_value, step) AS old_value, arg_max(new_value, step) AS new_value
    FROM correction_steps
    GROUP BY ALL
)
SELECT side, record_id, target_field, from_rule,
       lead(from_rule) OVER (PARTITION BY side, record_id, target_field ORDER BY from_rule) AS next_rule,
       old_value, new_value
FROM per_rule
WHERE old_value <> new_value
