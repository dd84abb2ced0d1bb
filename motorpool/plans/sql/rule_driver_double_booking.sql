SELECT h.bid, eid, h.fromdate, h.todate, count(*) AS n_clashes, min(o.bid) AS first_clash_bid
FROM hires h JOIN hires o USING (eid)
WHERE o.bid != h.bid AND o.fromdate <= h.todate AND h.fromdate <= o.todate
GROUP BY ALL
