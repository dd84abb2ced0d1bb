SELECT bid, sdate, days, plate, c.zip, c.brand, c.model, daily,
    (daily * days)::DECIMAL(38, 2) AS amount
FROM bookings b
JOIN assigns USING (bid)
JOIN car_details c USING (plate)
JOIN car_models m ON (m.brand, m.model) = (c.brand, c.model)
WHERE sdate <= DATE '2024-01-31' AND sdate + days > DATE '2024-01-15'
