SELECT bid, brand, model, days, daily, deposit, (daily * days)::DECIMAL(38, 2) AS rent
FROM bookings JOIN car_models USING (brand, model)
