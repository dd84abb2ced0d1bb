SELECT email, fsname || ' ' || lsname AS full_name,
    date_sub('year', dob, DATE '2024-07-01')::INT AS age,
    count(bid) AS n_bookings,
    max(sdate) AS last_sdate,
    coalesce(sum(10 * (todate - fromdate + 1)), 0)::DECIMAL(38, 2) AS driver_fees,
    coalesce(sum(cost) FILTER (cost > 0), 0)::DECIMAL(38, 2) AS charged,
    coalesce(-sum(cost) FILTER (cost < 0), 0)::DECIMAL(38, 2) AS refunded
FROM customers
LEFT JOIN bookings USING (email)
LEFT JOIN hires USING (bid)
LEFT JOIN returned USING (bid)
GROUP BY ALL
