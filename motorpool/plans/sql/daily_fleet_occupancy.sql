WITH rented AS (
    SELECT DISTINCT plate, sdate + unnest(range(days))::INT AS on_date, true AS is_out
    FROM assigns JOIN bookings USING (bid)
), car_days AS (
    SELECT plate, zip, DATE '2023-07-01' + unnest(range(550))::INT AS on_date FROM car_details
)
SELECT zip, on_date, count(*) AS n_cars, count(is_out) AS cars_out, cars_out / n_cars AS occupancy
FROM car_days LEFT JOIN rented USING (plate, on_date)
GROUP BY zip, on_date
