SELECT bid, plate, b.brand AS booked_brand, b.model AS booked_model,
    c.brand AS car_brand, c.model AS car_model
FROM assigns LEFT JOIN bookings b USING (bid) LEFT JOIN car_details c USING (plate)
WHERE b.brand IS NULL OR c.brand IS NULL OR b.brand != c.brand OR b.model != c.model
