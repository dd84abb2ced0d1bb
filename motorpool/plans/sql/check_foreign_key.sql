WITH everything AS (
    SELECT DISTINCT * FROM requests
    UNION ALL BY NAME SELECT 'customers' AS kind, * FROM customers
    UNION ALL BY NAME SELECT 'locations' AS kind, * FROM locations
    UNION ALL BY NAME SELECT 'employees' AS kind, * FROM employees
    UNION ALL BY NAME SELECT 'drivers' AS kind, * FROM drivers
    UNION ALL BY NAME SELECT 'car_models' AS kind, * FROM car_models
    UNION ALL BY NAME SELECT 'car_details' AS kind, * FROM car_details
    UNION ALL BY NAME SELECT 'bookings' AS kind, * FROM bookings
    UNION ALL BY NAME SELECT 'assigns' AS kind, * FROM assigns
    UNION ALL BY NAME SELECT 'handover' AS kind, * FROM handover
    UNION ALL BY NAME SELECT 'returned' AS kind, * FROM returned
    UNION ALL BY NAME SELECT 'hires' AS kind, * FROM hires
), foreign_keys(table_name, parent_table) AS (VALUES
    ('employees', 'locations'),
    ('car_details', 'locations'),
    ('bookings', 'locations'),
    ('car_details', 'car_models'),
    ('bookings', 'car_models'),
    ('bookings', 'customers'),
    ('drivers', 'employees'),
    ('handover', 'employees'),
    ('returned', 'employees'),
    ('hires', 'drivers'),
    ('assigns', 'car_details'),
    ('assigns', 'bookings'),
    ('handover', 'assigns'),
    ('hires', 'assigns'),
    ('returned', 'handover')
), keyed AS (
    SELECT seq, kind, table_name, parent_table,
        CASE WHEN parent_table = 'customers' THEN email
             WHEN parent_table = 'locations' THEN zip::VARCHAR
             WHEN parent_table IN ('employees', 'drivers') THEN eid::VARCHAR
             WHEN parent_table = 'car_models' THEN brand
             WHEN parent_table = 'car_details' THEN plate
             ELSE bid::VARCHAR END AS key1,
        IF(parent_table = 'car_models', model, '') AS key2
    FROM everything JOIN foreign_keys ON kind IN (table_name, parent_table)
)
SELECT table_name, parent_table, key1, key2,
    count(*) - count(seq) AS n_stored, count(seq) AS n_requests
FROM keyed
WHERE key1 IS NOT NULL AND key2 IS NOT NULL
GROUP BY ALL
HAVING NOT bool_or(kind = parent_table)
