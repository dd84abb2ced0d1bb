SELECT count(*) AS n_rentals, count(DISTINCT plate) AS n_cars
FROM bookings JOIN assigns USING (bid) JOIN car_details USING (plate)
WHERE sdate <= DATE '2024-01-31' AND sdate + days > DATE '2024-01-15'
