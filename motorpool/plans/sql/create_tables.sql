WITH layouts(table_name, names) AS (VALUES
    ('customers', ['email', 'dob', 'address', 'phone', 'fsname', 'lsname']),
    ('locations', ['zip', 'lname', 'laddr']),
    ('employees', ['eid', 'ename', 'ephone', 'zip']),
    ('drivers', ['eid', 'pdvl']),
    ('car_models', ['brand', 'model', 'capacity', 'deposit', 'daily']),
    ('car_details', ['plate', 'color', 'pyear', 'brand', 'model', 'zip']),
    ('bookings', ['bid', 'sdate', 'days', 'email', 'ccnum', 'bdate', 'brand', 'model', 'zip']),
    ('assigns', ['bid', 'plate']),
    ('handover', ['bid', 'eid']),
    ('returned', ['bid', 'eid', 'ccnum', 'cost']),
    ('hires', ['bid', 'eid', 'fromdate', 'todate', 'ccnum'])
), everything AS (
    SELECT 'customers' AS table_name, COLUMNS(*)::VARCHAR FROM customers
    UNION ALL BY NAME SELECT 'locations' AS table_name, COLUMNS(*)::VARCHAR FROM locations
    UNION ALL BY NAME SELECT 'employees' AS table_name, COLUMNS(*)::VARCHAR FROM employees
    UNION ALL BY NAME SELECT 'drivers' AS table_name, COLUMNS(*)::VARCHAR FROM drivers
    UNION ALL BY NAME SELECT 'car_models' AS table_name, COLUMNS(*)::VARCHAR FROM car_models
    UNION ALL BY NAME SELECT 'car_details' AS table_name, COLUMNS(*)::VARCHAR FROM car_details
    UNION ALL BY NAME SELECT 'bookings' AS table_name, COLUMNS(*)::VARCHAR FROM bookings
    UNION ALL BY NAME SELECT 'assigns' AS table_name, COLUMNS(*)::VARCHAR FROM assigns
    UNION ALL BY NAME SELECT 'handover' AS table_name, COLUMNS(*)::VARCHAR FROM handover
    UNION ALL BY NAME SELECT 'returned' AS table_name, COLUMNS(*)::VARCHAR FROM returned
    UNION ALL BY NAME SELECT 'hires' AS table_name, COLUMNS(*)::VARCHAR FROM hires
), cells AS (
    SELECT *, true AS present
    FROM everything UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE table_name)))
), places AS (
    SELECT table_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS pos
    FROM layouts
)
SELECT table_name, column_name, pos, count(present) AS n_rows,
    count(present) - count(cell) AS n_null, count(DISTINCT cell) AS n_distinct
FROM places LEFT JOIN cells USING (table_name, column_name)
GROUP BY ALL
