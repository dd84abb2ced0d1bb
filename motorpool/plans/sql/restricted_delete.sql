WITH past AS (
    SELECT bid FROM bookings WHERE sdate < DATE '2024-07-01'
), old_assigns AS (
    SELECT bid, (SELECT count(*) FROM handover WHERE bid = t.bid) + (SELECT count(*) FROM hires WHERE bid = t.bid) AS n
    FROM assigns t WHERE bid IN (FROM past)
), assigns_left AS (
    FROM assigns WHERE bid NOT IN (SELECT bid FROM old_assigns WHERE n = 0)
), old_bookings AS (
    SELECT bid, (SELECT count(*) FROM assigns_left WHERE bid = t.bid) AS n FROM past t
), bookings_left AS (
    FROM bookings WHERE bid NOT IN (SELECT bid FROM old_bookings WHERE n = 0)
), old_cars AS (
    SELECT plate, (SELECT count(*) FROM assigns_left WHERE plate = t.plate) AS n FROM car_details t WHERE pyear < 2020
), users AS (
    SELECT brand, model, zip FROM car_details WHERE plate NOT IN (SELECT plate FROM old_cars WHERE n = 0)
    UNION ALL SELECT brand, model, zip FROM bookings_left
    UNION ALL SELECT NULL, NULL, zip FROM employees
), targets (table_name, key1, key2, n_references) AS (
    SELECT 'assigns', bid::TEXT, '', n FROM old_assigns
    UNION ALL SELECT 'bookings', bid::TEXT, '', n FROM old_bookings
    UNION ALL SELECT 'car_details', plate, '', n FROM old_cars
    UNION ALL SELECT 'customers', email, '', (SELECT count(*) FROM bookings_left WHERE email = t.email) FROM customers t
    UNION ALL SELECT 'car_models', brand, model, (SELECT count(*) FROM users WHERE brand = t.brand AND model = t.model)
              FROM car_models t
    UNION ALL SELECT 'locations', zip::TEXT, '', (SELECT count(*) FROM users WHERE zip = t.zip) FROM locations t
)
SELECT *, n_references = 0 AS deleted FROM targets
