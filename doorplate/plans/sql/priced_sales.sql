SELECT * EXCLUDE (reasons) FROM measured_sales WHERE reasons = ''
