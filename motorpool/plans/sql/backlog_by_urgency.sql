SELECT bid, sdate, days, brand, model, zip
FROM bookings ANTI JOIN assigns USING (bid)
ORDER BY sdate, bid
