SELECT c.zip, date_trunc('month', sdate)::DATE AS month_start,
    count(*) AS n_bookings,
    sum(daily * days)::DECIMAL(38, 2) AS booking_revenue,
    count(DISTINCT plate) AS n_cars,
    CASE WHEN min(bdate) >= DATE '2024-04-01' THEN 'inserted'
         WHEN max(bdate) < DATE '2024-04-01' THEN 'unchanged'
         ELSE 'updated' END AS merge_action
FROM bookings b
JOIN assigns USING (bid)
JOIN car_details c USING (plate)
JOIN car_models m ON (m.brand, m.model) = (c.brand, c.model)
GROUP BY 1, 2
