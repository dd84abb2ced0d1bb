SELECT bid, plate, b.zip AS booking_zip, c.zip AS car_zip
FROM assigns LEFT JOIN bookings b USING (bid) LEFT JOIN car_details c USING (plate)
WHERE b.zip IS NULL OR c.zip IS NULL OR b.zip != c.zip
