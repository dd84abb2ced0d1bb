SELECT zip, lname, count(*) AS n_bookings
FROM bookings JOIN locations USING (zip)
GROUP BY ALL
HAVING count(*) > (SELECT count(*) / count(DISTINCT zip) FROM bookings)
