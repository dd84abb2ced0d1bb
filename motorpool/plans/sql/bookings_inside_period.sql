SELECT bid, sdate, days, zip
FROM bookings
WHERE sdate >= DATE '2024-01-15' AND sdate + days <= DATE '2024-01-31'
