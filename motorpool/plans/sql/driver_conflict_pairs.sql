SELECT a.bid AS bid_a, b.bid AS bid_b, eid,
    greatest(a.fromdate, b.fromdate) AS overlap_start,
    (least(a.todate, b.todate) - overlap_start + 1)::INT AS overlap_days
FROM hires a JOIN hires b USING (eid)
WHERE a.bid < b.bid AND a.fromdate <= b.todate AND b.fromdate <= a.todate
