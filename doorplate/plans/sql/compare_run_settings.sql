SELECT * FROM outcomes_by_setting(sales_in_scope := sales_of_any_scope)
