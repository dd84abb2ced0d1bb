SELECT bid, coalesce(r.ccnum, b.ccnum) AS ccnum, -cost AS refund
FROM returned r LEFT JOIN bookings b USING (bid)
WHERE cost < 0
