SELECT dateoftransfer, postcode, county, district, price, tfarea, priceper, propertytype, categorytype
FROM fully_priced_sales
