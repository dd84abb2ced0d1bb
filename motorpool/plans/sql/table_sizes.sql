SELECT 'customers' AS table_name, count(*) AS n_rows FROM customers
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'employees', count(*) FROM employees
UNION ALL SELECT 'drivers', count(*) FROM drivers
UNION ALL SELECT 'car_models', count(*) FROM car_models
UNION ALL SELECT 'car_details', count(*) FROM car_details
UNION ALL SELECT 'bookings', count(*) FROM bookings
UNION ALL SELECT 'assigns', count(*) FROM assigns
UNION ALL SELECT 'handover', count(*) FROM handover
UNION ALL SELECT 'returned', count(*) FROM returned
UNION ALL SELECT 'hires', count(*) FROM hires
