-- Each raw sale in scope, cleaned on its own.
SELECT transaction_uid, price, date_of_transfer::DATE AS dateoftransfer, coalesce(postcode, '') AS postcode,
       property_type AS propertytype, old_new AS oldnew, duration, coalesce(paon, '') AS paon,
       translate(coalesce(saon, ''), '[](){}', '      ') AS saon, coalesce(street, '') AS street,
       coalesce(locality, '') AS locality, coalesce(town_city, '') AS towncity, coalesce(district, '') AS district,
       coalesce(county, '') AS county, category_type AS categorytype, record_status AS recordstatus,
       year(date_of_transfer)::INT AS sale_year
FROM sales_in_scope
