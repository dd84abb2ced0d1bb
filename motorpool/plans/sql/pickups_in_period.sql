SELECT bid, sdate, brand, model, zip
FROM bookings
WHERE sdate BETWEEN DATE '2024-01-15' AND DATE '2024-01-31'
