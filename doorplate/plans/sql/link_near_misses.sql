SELECT transaction_uid, certificate_id, distance
FROM edit_distances(text_pairs := same_digit_pairs)
WHERE distance <= 2
QUALIFY distance = min(distance) OVER (PARTITION BY transaction_uid)
