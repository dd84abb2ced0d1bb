WITH actual(comparison, pos, cells) AS (
    SELECT 'booking_order', row_number() OVER (ORDER BY bid), concat(bid, ' ', bdate) FROM bookings
    UNION ALL
    SELECT 'return_staff', row_number() OVER (ORDER BY bid), concat(bid, ' ', eid) FROM returned
    UNION ALL
    SELECT 'driver_keys', row_number() OVER (ORDER BY eid), eid::VARCHAR FROM drivers
), expected(comparison, pos, cells) AS (
    SELECT 'booking_order', row_number() OVER (ORDER BY bdate, bid), concat(bid, ' ', bdate)
    FROM bookings
    UNION ALL
    SELECT 'return_staff', row_number() OVER (ORDER BY bid), concat(bid, ' ', eid) FROM handover
    UNION ALL
    SELECT 'driver_keys', row_number() OVER (ORDER BY eid), eid::VARCHAR
    FROM employees SEMI JOIN drivers USING (eid)
), sides AS (
    SELECT comparison, pos, a.cells AS actual, e.cells AS expected
    FROM actual a FULL JOIN expected e USING (comparison, pos)
), counted AS (
    SELECT comparison, count(actual) AS n_actual, count(expected) AS n_expected,
        count(*) FILTER (actual IS DISTINCT FROM expected) AS n_different,
        min(pos) FILTER (actual IS DISTINCT FROM expected) AS first_different
    FROM (VALUES ('booking_order'), ('return_staff'), ('driver_keys')) AS names(comparison)
    LEFT JOIN sides USING (comparison)
    GROUP BY comparison
)
SELECT *,
    CASE WHEN n_actual != n_expected THEN 'Mismatch length'
         WHEN n_different > 0 THEN 'Mismatch body'
         ELSE 'Correct' END AS verdict
FROM counted
