WITH rentals AS (
    SELECT bid, plate, sdate, sdate + days AS edate FROM assigns JOIN bookings USING (bid)
)
SELECT a.bid AS bid_a, b.bid AS bid_b, plate,
    greatest(a.sdate, b.sdate) AS overlap_start,
    (least(a.edate, b.edate) - overlap_start)::INT AS overlap_days
FROM rentals a JOIN rentals b USING (plate)
WHERE a.bid < b.bid AND a.sdate < b.edate AND b.sdate < a.edate
