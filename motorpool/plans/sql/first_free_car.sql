WITH rentals AS (
    SELECT bid, plate, sdate, sdate + days AS edate FROM assigns JOIN bookings USING (bid)
), waiting AS (
    SELECT * FROM bookings ANTI JOIN assigns USING (bid)
), free AS (
    SELECT w.bid, c.plate
    FROM waiting w
    JOIN car_details c USING (brand, model, zip)
    ANTI JOIN rentals r ON r.plate = c.plate AND r.sdate < w.sdate + w.days AND w.sdate <= r.edate
)
SELECT bid, min(plate) AS plate FROM free GROUP BY bid
