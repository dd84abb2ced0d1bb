WITH stored(table_name, key) AS (
    SELECT 'customers', [email] FROM customers
    UNION ALL SELECT 'locations', [zip::VARCHAR] FROM locations
    UNION ALL SELECT 'employees', [eid::VARCHAR] FROM employees
    UNION ALL SELECT 'drivers', [eid::VARCHAR] FROM drivers
    UNION ALL SELECT 'car_models', [brand, model] FROM car_models
    UNION ALL SELECT 'car_details', [plate] FROM car_details
    UNION ALL SELECT 'bookings', [bid::VARCHAR] FROM bookings
    UNION ALL SELECT 'assigns', [bid::VARCHAR] FROM assigns
    UNION ALL SELECT 'handover', [bid::VARCHAR] FROM handover
    UNION ALL SELECT 'returned', [bid::VARCHAR] FROM returned
    UNION ALL SELECT 'hires', [bid::VARCHAR] FROM hires
), incoming AS (
    SELECT DISTINCT seq, kind AS table_name, CASE kind
        WHEN 'customers' THEN [email]
        WHEN 'locations' THEN [zip::VARCHAR]
        WHEN 'employees' THEN [eid::VARCHAR]
        WHEN 'drivers' THEN [eid::VARCHAR]
        WHEN 'car_models' THEN [brand, model]
        WHEN 'car_details' THEN [plate]
        WHEN 'bookings' THEN [bid::VARCHAR]
        WHEN 'assigns' THEN [bid::VARCHAR]
        WHEN 'handover' THEN [bid::VARCHAR]
        WHEN 'returned' THEN [bid::VARCHAR]
        WHEN 'hires' THEN [bid::VARCHAR]
    END AS key
    FROM requests
    WHERE key IS NOT NULL
), counted AS (
    SELECT seq, table_name, list_count(key) < len(key) AS null_key,
        (SELECT count(*) FROM stored s WHERE s.table_name = i.table_name AND s.key = i.key)
            AS n_stored,
        (SELECT count(*) FROM incoming o
         WHERE o.table_name = i.table_name AND o.key = i.key AND o.seq != i.seq
           AND list_count(o.key) = len(o.key)) AS n_other_requests
    FROM incoming i
)
SELECT * FROM counted WHERE null_key OR n_stored > 0 OR n_other_requests > 0
