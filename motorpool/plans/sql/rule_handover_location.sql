SELECT bid, eid, b.zip AS booking_zip, e.zip AS employee_zip
FROM handover LEFT JOIN bookings b USING (bid) LEFT JOIN employees e USING (eid)
WHERE b.zip IS NULL OR e.zip IS NULL OR b.zip != e.zip
