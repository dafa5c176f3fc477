SELECT transaction_uid,
       CASE WHEN o.certificate_id IS NULL THEN 'gained' WHEN n.certificate_id IS NULL THEN 'lost' ELSE 'replaced' END
           AS change,
       o.certificate_id AS old_certificate_id, n.certificate_id AS new_certificate_id
FROM choose_certificate(certificates := earlier_certificates) o FULL JOIN choose_certificate n USING (transaction_uid)
WHERE o.certificate_id IS DISTINCT FROM n.certificate_id
