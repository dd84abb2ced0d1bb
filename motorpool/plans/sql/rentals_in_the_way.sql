SELECT bid, plate, sdate, sdate + days AS edate
FROM bookings JOIN assigns USING (bid)
WHERE sdate <= DATE '2024-01-31' AND sdate + days >= DATE '2024-01-15'
