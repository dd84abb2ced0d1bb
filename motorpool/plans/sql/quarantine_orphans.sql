WITH RECURSIVE stored(table_name, key) AS (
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
), links(table_name, key, parent_table, parent_key) AS (
    SELECT 'employees', [eid::VARCHAR], 'locations', [zip::VARCHAR] FROM employees
    UNION ALL SELECT 'car_details', [plate], 'locations', [zip::VARCHAR] FROM car_details
    UNION ALL SELECT 'bookings', [bid::VARCHAR], 'locations', [zip::VARCHAR] FROM bookings
    UNION ALL SELECT 'car_details', [plate], 'car_models', [brand, model] FROM car_details
    UNION ALL SELECT 'bookings', [bid::VARCHAR], 'car_models', [brand, model] FROM bookings
    UNION ALL SELECT 'bookings', [bid::VARCHAR], 'customers', [email] FROM bookings
    UNION ALL SELECT 'drivers', [eid::VARCHAR], 'employees', [eid::VARCHAR] FROM drivers
    UNION ALL SELECT 'handover', [bid::VARCHAR], 'employees', [eid::VARCHAR] FROM handover
    UNION ALL SELECT 'returned', [bid::VARCHAR], 'employees', [eid::VARCHAR] FROM returned
    UNION ALL SELECT 'hires', [bid::VARCHAR], 'drivers', [eid::VARCHAR] FROM hires
    UNION ALL SELECT 'assigns', [bid::VARCHAR], 'car_details', [plate] FROM assigns
    UNION ALL SELECT 'assigns', [bid::VARCHAR], 'bookings', [bid::VARCHAR] FROM assigns
    UNION ALL SELECT 'handover', [bid::VARCHAR], 'assigns', [bid::VARCHAR] FROM handover
    UNION ALL SELECT 'hires', [bid::VARCHAR], 'assigns', [bid::VARCHAR] FROM hires
    UNION ALL SELECT 'returned', [bid::VARCHAR], 'handover', [bid::VARCHAR] FROM returned
), removed(table_name, key, distance) AS (
    SELECT l.table_name, l.key, 1
    FROM links l ANTI JOIN stored s ON s.table_name = l.parent_table AND s.key = l.parent_key
    UNION
    SELECT l.table_name, l.key, r.distance + 1
    FROM links l JOIN removed r ON r.table_name = l.parent_table AND r.key = l.parent_key
)
SELECT table_name, key[1] AS row_key, min(distance) AS removal_round FROM removed GROUP BY ALL
