SELECT bid::VARCHAR AS payment_id, ccnum, (cost * 100)::BIGINT AS cents
FROM returned
WHERE cost > 0
