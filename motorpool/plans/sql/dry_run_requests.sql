WITH asked AS (
    SELECT DISTINCT seq, kind, bid, plate, eid, ccnum,
           CASE WHEN try_cast(fromdate AS DATE)::TEXT = fromdate THEN fromdate::DATE END AS first_day,
           CASE WHEN try_cast(todate AS DATE)::TEXT = todate THEN todate::DATE END AS last_day
    FROM requests WHERE kind IN ('assigns', 'handover', 'hires')
), rentals AS (
    SELECT plate, sdate, sdate + days AS edate FROM assigns JOIN bookings USING (bid)
)
SELECT seq, kind, r.bid, list_sort(list_filter(CASE kind
    WHEN 'assigns' THEN [
        if(r.bid IN (SELECT bid FROM assigns), 'duplicate', NULL),
        if(c.brand = b.brand AND c.model = b.model, NULL, 'car_model'),
        if(c.zip = b.zip, NULL, 'car_location'),
        if(EXISTS (FROM rentals x WHERE x.plate = r.plate AND x.sdate < b.sdate + b.days AND b.sdate < x.edate),
           'car_clash', NULL)]
    WHEN 'handover' THEN [
        if(r.bid IN (SELECT bid FROM handover), 'duplicate', NULL),
        if(r.bid IN (SELECT bid FROM assigns), NULL, 'unassigned'),
        if(e.zip = b.zip, NULL, 'employee_location')]
    ELSE [
        if(r.bid IN (SELECT bid FROM hires), 'duplicate', NULL),
        if(r.bid IN (SELECT bid FROM assigns), NULL, 'unassigned'),
        if(r.eid IN (SELECT eid FROM drivers), NULL, 'unknown_driver'),
        if(r.ccnum IS NULL, 'no_card', NULL),
        if(first_day <= last_day,
           if(b.sdate <= first_day AND last_day <= b.sdate + b.days, NULL, 'outside_booking'), 'bad_dates'),
        if(first_day <= last_day AND EXISTS (
               FROM hires x WHERE x.eid = r.eid AND x.bid != r.bid AND x.fromdate <= last_day AND first_day <= x.todate),
           'driver_clash', NULL)]
    END, lambda name: name IS NOT NULL)) AS broken_rules
FROM asked r
LEFT JOIN bookings b ON b.bid = r.bid
LEFT JOIN car_details c ON c.plate = r.plate
LEFT JOIN employees e ON e.eid = r.eid
