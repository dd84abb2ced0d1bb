WITH periods AS (
    SELECT *, period_end AS last_day
    FROM (VALUES
        (DATE '2024-01-15', DATE '2024-01-31'),
        (DATE '2024-02-29', DATE '2024-02-29'),
        (DATE '2023-07-01', DATE '2024-12-31'),
        (DATE '2022-01-01', DATE '2022-12-31')
    ) AS bounds(period_start, period_end)
), rentals AS (
    SELECT b.sdate, b.days, c.plate, m.daily
    FROM bookings b
    JOIN assigns USING (bid)
    JOIN car_details c USING (plate)
    LEFT JOIN car_models m ON (m.brand, m.model) = (c.brand, c.model)
), parts AS (
    SELECT period_start, period_end,
        (SELECT coalesce(sum(daily * days), 0) FROM rentals
         WHERE sdate <= last_day AND sdate + days > period_start) AS rent,
        (SELECT coalesce(sum(10 * (todate - fromdate + 1)), 0) FROM hires
         WHERE fromdate <= last_day AND todate >= period_start) AS fees,
        (SELECT 100 * count(DISTINCT plate) FROM rentals
         WHERE sdate <= last_day AND sdate + days > period_start) AS cost
    FROM periods
)
SELECT period_start, period_end,
    rent::DECIMAL(38, 2) AS booking_revenue,
    fees::DECIMAL(38, 2) AS driver_revenue,
    cost::DECIMAL(38, 2) AS fleet_cost,
    (rent + fees - cost)::DECIMAL(38, 2) AS revenue
FROM parts
