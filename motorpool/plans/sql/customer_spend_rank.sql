WITH rents AS (
    SELECT email, daily * days AS rent
    FROM bookings b
    JOIN assigns USING (bid)
    JOIN car_details c USING (plate)
    JOIN car_models m ON (m.brand, m.model) = (c.brand, c.model)
), spent AS (
    SELECT email, coalesce(sum(rent), 0)::DECIMAL(38, 2) AS spend
    FROM customers LEFT JOIN rents USING (email)
    GROUP BY email
)
SELECT *,
    count(*) OVER (ORDER BY spend DESC) AS rank,
    dense_rank() OVER (ORDER BY spend DESC) AS tier,
    row_number() OVER (ORDER BY spend DESC, email) AS pos
FROM spent
