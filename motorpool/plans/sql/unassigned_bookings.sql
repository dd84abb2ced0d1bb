SELECT bid, sdate, sdate + days AS edate, brand, model, zip, count(c.plate) AS pool_cars
FROM bookings LEFT JOIN car_details c USING (brand, model, zip)
WHERE bid NOT IN (SELECT bid FROM assigns)
GROUP BY ALL
