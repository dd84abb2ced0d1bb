SELECT bid, (daily * days)::DECIMAL(38, 2) AS rent, deposit,
    (daily * days - deposit)::DECIMAL(18, 2) AS balance
FROM bookings JOIN car_models USING (brand, model)
WHERE bid IN (SELECT bid FROM handover EXCEPT SELECT bid FROM returned)
