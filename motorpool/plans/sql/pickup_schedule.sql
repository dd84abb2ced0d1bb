SELECT bid, row_number() OVER (ORDER BY zip, sdate, plate NULLS LAST, bid) AS pos,
    zip, sdate, plate, eid AS driver_eid, phone
FROM bookings
LEFT JOIN assigns USING (bid)
LEFT JOIN hires USING (bid)
LEFT JOIN customers USING (email)
