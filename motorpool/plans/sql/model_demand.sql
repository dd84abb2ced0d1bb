SELECT brand, model, capacity, count(*) AS n_bookings, sum(days)::BIGINT AS total_days
FROM bookings JOIN car_models USING (brand, model)
WHERE sdate BETWEEN DATE '2024-01-15' AND DATE '2024-01-31'
  AND capacity IN (5, 7, NULL)
  AND brand != 'x'' OR ''1''=''1'
GROUP BY ALL
