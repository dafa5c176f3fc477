SELECT certificate_id, e.postcode, e.add1, e.add2, e.add3, e.add,
       [e.add1, e.add2, e.add3, e.add] <> [c.add1, c.add2, c.add3, c.add] AS changed
FROM certificates_by_epoch e JOIN clean_certificates c USING (certificate_id)
WHERE first_rule = 120
