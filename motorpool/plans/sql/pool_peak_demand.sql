WITH busiest AS (
    SELECT DISTINCT ON (brand, model, zip) brand, model, zip, day, count(*) AS running
    FROM (SELECT *, sdate + unnest(range(days))::INT AS day FROM bookings)
    GROUP BY brand, model, zip, day
    ORDER BY running DESC, day
), sizes AS (
    SELECT brand, model, zip, count(plate) AS n_cars, count(bid) AS n_bookings
    FROM (FROM bookings UNION ALL BY NAME FROM car_details)
    GROUP BY ALL
)
SELECT sizes.*, coalesce(running, 0) AS peak, day AS peak_date,
    greatest(peak - n_cars, 0) AS shortfall
FROM sizes LEFT JOIN busiest USING (brand, model, zip)
