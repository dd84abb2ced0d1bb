WITH periods(period_start, period_end) AS (VALUES
    (DATE '2023-07-01', DATE '2023-09-30'),
    (DATE '2023-10-01', DATE '2023-12-31'),
    (DATE '2024-01-01', DATE '2024-03-31'),
    (DATE '2024-04-01', DATE '2024-06-30'),
    (DATE '2023-07-01', DATE '2024-06-30')
)
SELECT period_start, period_end, c.zip,
    count(*) AS n_bookings,
    sum(daily * days)::DECIMAL(38, 2) AS booking_revenue,
    count(DISTINCT plate) AS n_cars,
    (100 * n_cars)::DECIMAL(38, 2) AS fleet_cost
FROM bookings
JOIN periods ON sdate BETWEEN period_start AND period_end
JOIN assigns USING (bid)
JOIN car_details c USING (plate)
JOIN car_models m ON (m.brand, m.model) = (c.brand, c.model)
GROUP BY period_start, period_end, ROLLUP (c.zip)
