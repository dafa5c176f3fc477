SELECT transaction_uid, certificate_id, s.postcode, price, dateoftransfer, s.propertytype AS sale_type,
       c.propertytype AS certificate_type, tfarea, numberrooms,
       (inspectiondate - dateoftransfer)::INT AS inspection_gap, (lodgementdate - dateoftransfer)::INT AS lodgement_gap,
       count(*) OVER (PARTITION BY transaction_uid) AS candidates,
       count(*) OVER (PARTITION BY certificate_id) AS certificate_uses
FROM link_first_tier JOIN clean_sales s USING (transaction_uid) JOIN clean_certificates c USING (certificate_id)
