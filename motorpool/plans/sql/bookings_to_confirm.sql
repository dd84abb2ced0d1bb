SELECT bid, email, bdate, sdate, days
FROM bookings
WHERE days >= 14 OR (sdate - bdate <= 2 AND days != 1)
