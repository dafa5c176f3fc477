-- The raw sales after all monthly updates.
SELECT * EXCLUDE (update_id) FROM merge_monthly_updates
