SELECT bid, email, zip, plate, sdate + days AS due_date,
    (DATE '2024-07-01' - due_date)::INT AS days_overdue,
    (daily * days - deposit)::DECIMAL(18, 2) AS balance
FROM bookings LEFT JOIN assigns USING (bid) LEFT JOIN car_models USING (brand, model)
WHERE sdate + days < DATE '2024-07-01'
  AND bid IN (SELECT bid FROM handover EXCEPT SELECT bid FROM returned)
