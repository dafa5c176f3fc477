-- The raw certificates that only the archive has, with ids after the current ones.
SELECT (SELECT max(certificate_id) FROM certificates) + row_number() OVER (ORDER BY record_id) AS certificate_id, *
FROM (SELECT DISTINCT m.*, address1, address2, address3
      FROM merge_certificate_archive m JOIN certificate_archive ON origin = 'archive' AND record_id = archive_key)
