WITH rents AS (
    SELECT plate, daily * days AS amount
    FROM bookings b
    JOIN assigns USING (bid)
    JOIN car_details c USING (plate)
    JOIN car_models m ON (m.brand, m.model) = (c.brand, c.model)
), earned AS (
    SELECT plate, coalesce(sum(amount), 0)::DECIMAL(38, 2) AS rent
    FROM car_details LEFT JOIN rents USING (plate)
    GROUP BY plate
)
SELECT *, (SELECT count(*) FROM earned o WHERE o.rent >= e.rent) AS rank FROM earned e
