SELECT brand, model, zip, plate
FROM car_details
WHERE plate NOT IN (
    SELECT plate
    FROM bookings JOIN assigns USING (bid)
    WHERE sdate <= DATE '2024-01-31' AND sdate + days >= DATE '2024-01-15'
)
