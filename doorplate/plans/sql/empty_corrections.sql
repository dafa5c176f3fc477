SELECT * FROM address_corrections WHERE false
