-- The sales that get a certificate, with their ratios and the bounds that they break.
SELECT transaction_uid, certificate_id, dateoftransfer, sale_year, s.postcode, county, district, s.propertytype, oldnew,
       duration, categorytype, price, tfarea, numberrooms,
       nullif(CASE WHEN tfarea = 0 THEN price * 'Infinity'::DOUBLE ELSE price / tfarea END, 'NaN'::DOUBLE) AS priceper,
       nullif(CASE WHEN numberrooms = 0 THEN tfarea * 'Infinity'::DOUBLE ELSE tfarea / numberrooms END, 'NaN'::DOUBLE)
           AS floorper,
       concat_ws(',', CASE WHEN numberrooms > 20 THEN 'rooms_high' END, CASE WHEN tfarea < 10 THEN 'area_low' END,
                 CASE WHEN tfarea > 1000 THEN 'area_high' END, CASE WHEN priceper > 60000 THEN 'priceper_high' END,
                 CASE WHEN floorper < 5 THEN 'floorper_low' END, CASE WHEN floorper > 250 THEN 'floorper_high' END)
           AS reasons
FROM choose_certificate JOIN clean_sales s USING (transaction_uid) JOIN clean_certificates USING (certificate_id)
