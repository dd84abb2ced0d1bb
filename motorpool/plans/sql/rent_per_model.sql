SELECT m.brand, m.model, count(*) AS n_rentals, sum(daily * days)::DECIMAL(38, 2) AS rent
FROM bookings b
JOIN assigns USING (bid)
JOIN car_details c USING (plate)
JOIN car_models m ON (m.brand, m.model) = (c.brand, c.model)
GROUP BY ALL
