SELECT correction_id, count(record_id) AS in_scope, count(*) FILTER (old_value <> new_value) AS changed,
       CASE WHEN in_scope = 0 THEN 'no_records' WHEN changed = 0 THEN 'no_effect' ELSE 'used' END AS status
FROM address_corrections LEFT JOIN correction_steps USING (correction_id)
GROUP BY correction_id
