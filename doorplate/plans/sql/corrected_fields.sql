-- Per record and epoch, the fields that any correction has reached; the others are null.
SELECT side, record_id, first_rule,
       arg_max(new_value, step) FILTER (target_field = 'saon') AS saon,
       arg_max(new_value, step) FILTER (target_field = 'paon') AS paon,
       arg_max(new_value, step) FILTER (target_field = 'add') AS add,
       arg_max(new_value, step) FILTER (target_field = 'add1') AS add1,
       arg_max(new_value, step) FILTER (target_field = 'add2') AS add2,
       arg_max(new_value, step) FILTER (target_field = 'add3') AS add3
FROM correction_steps JOIN correction_epochs ON greatest(from_rule, 120) <= first_rule
GROUP BY ALL
