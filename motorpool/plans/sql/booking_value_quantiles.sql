WITH sorted AS (
    SELECT zip, count(*) AS n_bookings, list_sort(list((daily * days)::DECIMAL(38, 2))) AS rents
    FROM bookings JOIN car_models USING (brand, model)
    GROUP BY zip
)
SELECT zip, n_bookings,
    rents[(n_bookings * 50 + 99) // 100] AS p50,
    rents[(n_bookings * 90 + 99) // 100] AS p90,
    rents[(n_bookings * 99 + 99) // 100] AS p99
FROM sorted
