SELECT bid, sdate, days, plate FROM bookings JOIN assigns USING (bid)
