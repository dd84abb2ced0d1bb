WITH old_returns AS (
    SELECT bid FROM returned JOIN bookings USING (bid) WHERE sdate + days < DATE '2024-06-01'
), targets AS (
    SELECT 'returned' AS table_name, bid AS row_key, 0::BIGINT AS n_references FROM old_returns
    UNION ALL
    SELECT 'handover', bid,
        (SELECT count(*) FROM returned r WHERE r.bid = h.bid AND r.bid NOT IN (FROM old_returns))
    FROM handover h JOIN bookings USING (bid)
    WHERE sdate < DATE '2024-06-01'
    UNION ALL
    SELECT 'hires', bid, 0 FROM hires WHERE todate < DATE '2024-06-01'
    UNION ALL
    SELECT 'drivers', eid,
        (SELECT count(*) FROM hires h WHERE h.eid = d.eid AND todate >= DATE '2024-06-01')
    FROM drivers d
)
SELECT *, n_references = 0 AS deleted FROM targets
