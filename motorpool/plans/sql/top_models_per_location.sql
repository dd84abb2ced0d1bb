WITH counts AS (SELECT zip, brand, model, count(*) AS n_bookings FROM bookings GROUP BY ALL)
SELECT zip, c.brand, c.model, c.n_bookings, count(*)::INT AS rank
FROM counts c JOIN counts o USING (zip)
WHERE o.n_bookings >= c.n_bookings
GROUP BY ALL
HAVING count(*) <= 3
