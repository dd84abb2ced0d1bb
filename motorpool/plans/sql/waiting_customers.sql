SELECT email, count(*) AS n_waiting, min(sdate) AS first_sdate
FROM bookings
WHERE bid NOT IN (SELECT bid FROM assigns)
GROUP BY email
