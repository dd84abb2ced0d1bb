SELECT calendar, strftime(first_day, '%Y%m')::INTEGER AS start_month,
    count(*) AS n_spans, count(DISTINCT owner) AS n_owners, sum(days)::BIGINT AS n_days
FROM (
    SELECT 'car_calendar' AS calendar, plate AS owner, sdate AS first_day, days
    FROM assigns JOIN bookings USING (bid)
    UNION ALL
    SELECT 'driver_calendar', eid::VARCHAR, fromdate, todate - fromdate + 1 FROM hires
)
GROUP BY ALL
