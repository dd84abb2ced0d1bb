SELECT zip, lname,
    (SELECT count(*) FROM car_details c WHERE c.zip = l.zip) AS n_cars,
    (SELECT count(*) FROM employees e WHERE e.zip = l.zip) AS n_employees,
    (SELECT count(*) FROM bookings b WHERE b.zip = l.zip) AS n_bookings
FROM locations l
