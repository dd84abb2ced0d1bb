SELECT zip, count(*) AS n_bookings, sum(days)::BIGINT AS total_days,
    min(sdate) AS first_sdate, max(sdate) AS last_sdate
FROM bookings
GROUP BY zip
