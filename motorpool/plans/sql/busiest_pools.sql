SELECT brand, model, zip, count(*) AS approx_bookings
FROM bookings
GROUP BY ALL
HAVING count(*) * 500 >= (SELECT count(*) FROM bookings)
