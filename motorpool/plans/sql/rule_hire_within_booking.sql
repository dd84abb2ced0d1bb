SELECT bid, eid, fromdate, todate, sdate, sdate + days AS edate,
    (CASE WHEN sdate IS NOT NULL THEN greatest(sdate - fromdate, 0) END)::INT AS days_early,
    (CASE WHEN sdate IS NOT NULL THEN greatest(todate - edate, 0) END)::INT AS days_late
FROM hires LEFT JOIN bookings USING (bid)
WHERE sdate IS NULL OR fromdate < sdate OR todate > sdate + days
