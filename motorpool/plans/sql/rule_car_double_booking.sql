WITH rentals AS (
    SELECT bid, plate, sdate, sdate + days AS edate FROM assigns JOIN bookings USING (bid)
)
SELECT r.bid, plate, r.sdate, r.edate, count(*) AS n_clashes, min(o.bid) AS first_clash_bid
FROM rentals r JOIN rentals o USING (plate)
WHERE o.bid != r.bid AND o.sdate < r.edate AND r.sdate < o.edate
GROUP BY ALL
