SELECT b.bid, a.plate, h.eid AS driver_eid, v.eid AS handover_eid, r.eid AS return_eid, r.cost,
    CASE WHEN r.bid IS NOT NULL THEN 'returned'
         WHEN v.bid IS NOT NULL THEN 'handed_over'
         WHEN a.bid IS NOT NULL THEN 'assigned'
         ELSE 'booked' END AS stage,
    (r.bid IS NOT NULL AND v.bid IS NULL)
        OR ((v.bid IS NOT NULL OR h.bid IS NOT NULL) AND a.bid IS NULL) AS has_gap
FROM bookings b
LEFT JOIN assigns a ON a.bid = b.bid
LEFT JOIN hires h ON h.bid = b.bid
LEFT JOIN handover v ON v.bid = b.bid
LEFT JOIN returned r ON r.bid = b.bid
