SELECT bid, eid, cost,
    (daily * days - deposit)::DECIMAL(18, 2) AS expected_cost,
    (cost - expected_cost)::DECIMAL(18, 2) AS difference
FROM returned LEFT JOIN bookings USING (bid) LEFT JOIN car_models USING (brand, model)
WHERE expected_cost IS NULL OR expected_cost != cost
