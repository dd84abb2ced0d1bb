WITH ties AS (
    SELECT eid, eid IN (SELECT eid FROM drivers) AS is_driver,
        (SELECT count(*) FROM handover h WHERE h.eid = e.eid) AS n_handovers,
        (SELECT count(*) FROM returned r WHERE r.eid = e.eid) AS n_returns,
        (SELECT count(*) FROM hires h JOIN drivers USING (eid) WHERE h.eid = e.eid) AS n_hires
    FROM employees e
)
SELECT *, n_handovers + n_returns + n_hires = 0 AS removable FROM ties
