WITH months AS (
    SELECT day::DATE AS month_start, last_day(day) AS month_end
    FROM generate_series(DATE '2023-07-01', DATE '2024-12-01', INTERVAL 1 MONTH) AS calendar(day)
), cars AS (
    SELECT bid, plate, zip, daily
    FROM assigns JOIN car_details USING (plate) LEFT JOIN car_models USING (brand, model)
), entries AS (
    SELECT cars.zip, month_start,
        coalesce(sum(daily * days), 0) - 100 * count(DISTINCT plate) AS amount
    FROM cars
    JOIN bookings USING (bid)
    JOIN months ON sdate <= month_end AND sdate + days > month_start
    GROUP BY ALL
    UNION ALL
    SELECT zip, month_start, 10 * (todate - fromdate + 1)
    FROM cars
    JOIN hires USING (bid)
    JOIN months ON fromdate <= month_end AND todate >= month_start
    UNION ALL
    SELECT zip, month_start, 0 FROM locations, months
), revenues AS (
    SELECT zip, month_start, sum(amount)::DECIMAL(38, 2) AS revenue
    FROM entries JOIN locations USING (zip)
    GROUP BY ALL
)
SELECT *, (count(*) OVER (PARTITION BY month_start ORDER BY revenue DESC))::INT AS rank
FROM revenues
