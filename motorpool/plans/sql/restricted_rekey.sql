WITH stored (table_name, key1, key2, referenced) AS (
    SELECT 'customers', email, '', email IN (SELECT email FROM bookings) FROM customers
    UNION ALL SELECT 'car_details', plate, '', plate IN (SELECT plate FROM assigns) FROM car_details
    UNION ALL SELECT 'car_models', brand, model,
                     EXISTS (FROM bookings WHERE brand = t.brand AND model = t.model)
                     OR EXISTS (FROM car_details WHERE brand = t.brand AND model = t.model)
              FROM car_models t
), asked AS (
    SELECT *, translate(key1, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS new_key1,
              translate(key2, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS new_key2,
              key1 = new_key1 AND key2 = new_key2 AS standard
    FROM stored
)
SELECT table_name, key1, key2, new_key1, new_key2,
       CASE WHEN standard THEN 'unchanged'
            WHEN referenced THEN 'restricted'
            WHEN row_number() OVER rivals > 1 THEN 'taken'
            ELSE 'updated' END AS outcome
FROM asked
WINDOW rivals AS (PARTITION BY table_name, new_key1, new_key2 ORDER BY standard DESC, referenced, key1, key2)
