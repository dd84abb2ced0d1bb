WITH entries AS (
    SELECT bid, 'deposit' AS entry_type, ccnum, bdate AS entry_date, deposit AS amount
    FROM bookings JOIN car_models USING (brand, model)
    UNION ALL
    SELECT bid, 'driver_fee', hires.ccnum, fromdate, (10 * (todate - fromdate + 1))::DECIMAL(18, 2)
    FROM bookings JOIN hires USING (bid)
    UNION ALL
    SELECT bid, 'settlement', coalesce(returned.ccnum, bookings.ccnum), sdate + days, cost
    FROM bookings JOIN returned USING (bid)
)
SELECT *, sum(amount) OVER (PARTITION BY ccnum ORDER BY entry_date, bid, entry_type) AS running_total
FROM entries
