SELECT transaction_uid, certificate_id, price, tfarea, numberrooms, reasons FROM measured_sales WHERE reasons <> ''
