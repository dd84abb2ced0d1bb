WITH rentals AS (
    SELECT bid, plate, sdate, sdate + days AS edate FROM assigns JOIN bookings USING (bid)
), breaches AS (
    SELECT b.zip,
        EXISTS (
            SELECT 1 FROM rentals o
            WHERE o.plate = a.plate AND o.bid != b.bid
              AND o.sdate < b.sdate + b.days AND b.sdate < o.edate
        ) AS car_clash,
        a.bid IS NOT NULL AND (c.plate IS NULL OR c.brand != b.brand OR c.model != b.model)
            AS wrong_model,
        a.bid IS NOT NULL AND (c.plate IS NULL OR c.zip != b.zip) AS wrong_location,
        v.bid IS NOT NULL AND (e.eid IS NULL OR e.zip != b.zip) AS wrong_employee,
        EXISTS (
            SELECT 1 FROM hires o
            WHERE o.eid = h.eid AND o.bid != h.bid
              AND o.fromdate <= h.todate AND h.fromdate <= o.todate
        ) AS driver_clash,
        h.fromdate < b.sdate OR h.todate > b.sdate + b.days AS hire_outside
    FROM bookings b
    LEFT JOIN assigns a ON a.bid = b.bid
    LEFT JOIN car_details c ON c.plate = a.plate
    LEFT JOIN handover v ON v.bid = b.bid
    LEFT JOIN employees e ON e.eid = v.eid
    LEFT JOIN hires h ON h.bid = b.bid
)
SELECT zip, count(*) AS n_bookings,
    count(*) FILTER (car_clash) AS n_car_clash,
    count(*) FILTER (wrong_model) AS n_wrong_model,
    count(*) FILTER (wrong_location) AS n_wrong_location,
    count(*) FILTER (wrong_employee) AS n_wrong_employee,
    count(*) FILTER (driver_clash) AS n_driver_clash,
    count(*) FILTER (hire_outside) AS n_hire_outside,
    count(*) FILTER (
        car_clash OR wrong_model OR wrong_location OR wrong_employee OR driver_clash OR hire_outside
    ) AS n_any
FROM breaches
GROUP BY zip
