SELECT * FROM address_dictionary WHERE false
