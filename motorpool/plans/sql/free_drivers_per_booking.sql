WITH waiting AS (
    SELECT * FROM bookings SEMI JOIN assigns USING (bid) ANTI JOIN hires USING (bid)
), free AS (
    SELECT w.bid, e.eid
    FROM waiting w
    JOIN employees e USING (zip)
    JOIN drivers USING (eid)
    ANTI JOIN hires h ON h.eid = e.eid AND h.fromdate <= w.sdate + w.days AND h.todate >= w.sdate
)
SELECT bid, count(eid) AS n_free, min(eid) AS first_eid
FROM waiting LEFT JOIN free USING (bid)
GROUP BY bid
