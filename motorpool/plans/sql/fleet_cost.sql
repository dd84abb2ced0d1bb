SELECT plate, c.zip, count(*) AS n_bookings,
    coalesce(sum(daily * days), 0)::DECIMAL(38, 2) AS booking_revenue,
    100::DECIMAL(38, 2) AS fleet_cost,
    booking_revenue - fleet_cost AS margin
FROM bookings b
JOIN assigns USING (bid)
JOIN car_details c USING (plate)
LEFT JOIN car_models m ON (m.brand, m.model) = (c.brand, c.model)
WHERE sdate <= DATE '2024-01-31' AND sdate + days > DATE '2024-01-15'
GROUP BY plate, c.zip
